"""Reference L2-regularized multinomial logistic regression, fitted with Newton's method."""

import numpy as np
import pandas as pd

from gradewatch.plans.shared_sql import SPLIT_ASSIGNMENT_CTE
from gradewatch.schema import QUALITY_SCHEMA
from tests.comparison import run_sql


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_reference_model(
    data_dir: str, balanced: bool = False
) -> tuple[np.ndarray, float, pd.DataFrame]:
    """Return coefficients (a row per label, intercept first), objective and record probabilities."""
    records = run_sql(
        f"WITH {SPLIT_ASSIGNMENT_CTE} FROM assigned WHERE trainable", data_dir
    ).to_pandas()
    is_train = (records.split_name == "train").to_numpy()
    features = records[QUALITY_SCHEMA.feature_names].to_numpy(float)
    train_std = features[is_train].std(axis=0)
    scaled = (features - features[is_train].mean(axis=0)) / np.where(
        train_std > 0, train_std, 1
    )
    design_matrix = np.column_stack([np.ones(len(features)), scaled])
    x = design_matrix[is_train]
    y = records.quality_label.to_numpy()[is_train, None] == np.array(
        QUALITY_SCHEMA.labels
    )
    sample_weights = y @ (len(x) / (3 * y.sum(axis=0))) if balanced else np.ones(len(x))

    penalty_mask = np.tile([0.0] + [1.0] * 10, (3, 1))
    coefficients = np.zeros((3, 11))
    for _ in range(50):
        p = softmax(x @ coefficients.T)
        gradient = (
            sample_weights[:, None] * (p - y)
        ).T @ x + penalty_mask * coefficients
        weighted_covariance = (
            sample_weights[:, None, None] * p[:, :, None] * (np.eye(3) - p[:, None, :])
        )
        hessian = np.einsum(
            "nab,ni,nj->aibj", weighted_covariance, x, x, optimize=True
        ).reshape(33, 33)
        step = np.linalg.lstsq(
            hessian + np.diag(penalty_mask.ravel()), gradient.ravel(), 1e-12
        )[0]
        coefficients -= step.reshape(3, 11)

    probabilities = softmax(design_matrix @ coefficients.T)
    loss = -(sample_weights * np.log(probabilities[is_train][y])).sum()
    columns = list(QUALITY_SCHEMA.probability_columns.values())
    probabilities_pdf = pd.DataFrame(probabilities, records.record_id, columns)
    return (
        coefficients,
        loss + (penalty_mask * coefficients**2).sum() / 2,
        probabilities_pdf,
    )
