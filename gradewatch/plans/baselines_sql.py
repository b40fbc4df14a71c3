"""DuckDB query that defines the expected result of the saved-baseline drift job."""

from gradewatch.plans.drift_sql import build_drift_ctes, status
from gradewatch.plans.shared_sql import ALL_FEATURES_FINITE
from gradewatch.plans.uploads_sql import READ_QUALITY_CSV

_ROWS_OF_COMPLETE_FILES = f"""
    FROM ({READ_QUALITY_CSV})
    QUALIFY bool_and(coalesce({ALL_FEATURES_FINITE}, false)) OVER (PARTITION BY upload_id)"""

DRIFT_FROM_SAVED_BASELINE = f"""{build_drift_ctes(reference=_ROWS_OF_COMPLETE_FILES)}
SELECT feature_name, (SELECT count(DISTINCT upload_id) FROM reference) AS file_count,
       cut.reference_count, coalesce(production_count, 0) AS production_count, cut.cuts, psi,
       {status("psi")} AS status, {status("max(psi) OVER ()")} AS overall_status
FROM cut LEFT JOIN drift USING (feature_name)"""
