"""Test data builders for the worked examples."""

from datetime import datetime, timedelta

from tests.odd_tables import FEATURES, START


def at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` after 00:00 on Saturday, 8 March 2025."""
    return START + timedelta(hours=hours)


def features(row_count: int = 1, **overrides) -> dict:
    """Build a feature dict with every value set to 1 unless overridden."""
    return dict.fromkeys(FEATURES, 1) | {"row_count": row_count} | overrides


def records(*overrides: dict) -> list[dict]:
    """Build one record per override, defaulting to valid GOOD records with IDs 0, 1, ..."""
    defaults = features() | {"measured_at": START, "quality_label": "GOOD"}
    return [
        {"record_id": n} | defaults | override for n, override in enumerate(overrides)
    ]


def make_log_rows(*overrides: dict) -> list[dict]:
    """Build one row per override, defaulting to successful GOOD predictions with IDs p0, p1, ..."""
    defaults = {
        "success": True,
        "confidence": 0.9,
        "latency_seconds": 0.0,
        "logged_at": START,
    }
    defaults |= {"prediction": "GOOD", "model_name": "m", "model_version": "1"}
    return [
        {"prediction_id": f"p{n}"} | defaults | override
        for n, override in enumerate(overrides)
    ]


def make_file_lines(file_id_column: str, *files: list[str]) -> list[dict]:
    """Build one row per line of each file, with zero-based file IDs and line numbers."""
    return [
        {file_id_column: file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines)
    ]
