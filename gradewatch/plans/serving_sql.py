"""DuckDB reference query for evaluating served predictions."""

from gradewatch.plans.shared_sql import LABELS, LOG_DATE, build_metrics_query

EVALUATE_SERVED_PREDICTIONS = f"""
WITH served AS (
    SELECT DISTINCT prediction_id, prediction,
           struct_pack(week_start := CAST(date_trunc('week', {LOG_DATE}) AS DATE),
                       model_name, model_version) AS segment
    FROM prediction_log WHERE success AND prediction IS NOT NULL),
reviewed AS (
    FROM served JOIN reviewed_records USING (prediction_id) WHERE quality_label IN {LABELS}
    QUALIFY row_number() OVER (
        PARTITION BY prediction_id ORDER BY labelled_at DESC, record_id DESC) = 1)
SELECT unnest(segment), served_count AS prediction_count,
       coalesce(record_count, 0) AS reviewed_count, accuracy, f1_macro, poor_recall,
       CASE WHEN reviewed_count < 30 THEN 'INSUFFICIENT_DATA'
            WHEN passed THEN 'PASSED' ELSE 'FAILED' END AS status
FROM (SELECT segment, count(*) AS served_count FROM served GROUP BY segment)
LEFT JOIN ({build_metrics_query("reviewed", "segment", "quality_label")}) USING (segment)"""
