"""Rating grade models. Their input is the approval history with point-in-time financials."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from ratingsnap.functions.dates import days_between
from ratingsnap.functions.grades import grade_notch
from ratingsnap.functions.literals import literal
from ratingsnap.history.approvals import APPROVAL_KEY
from ratingsnap.models.features import FINANCIAL_INPUTS, HAS_FINANCIALS, with_features
from ratingsnap.operators.ordered import along_time, following, previous, total_before
from ratingsnap.settings import GRADE_LEVELS
from ratingsnap.workspace import materialize

DOWNGRADE_HORIZON_DAYS = 540

# All of these features are known at approval time.
RISK_INPUTS = (
    "grade_level",
    grade_notch("grade_label"),
    "grade_level - earlier.grade_level",
    "grade_level - try_divide(earlier_levels, earlier_approvals)",
    f"ln(1 + {days_between('earlier.approved_at', 'approved_at')})",
    *FINANCIAL_INPUTS,
)


def predict_shadow_grades(history: DataFrame, test_from: date) -> DataFrame:
    """Predict grade levels from financials alone, with a linear regression fitted on approvals before ``test_from``."""
    columns = (*APPROVAL_KEY, "grade_level", "is_test")
    dataset = materialize(
        history.filter(f"grade_level IS NOT NULL AND {HAS_FINANCIALS}").selectExpr(
            *columns[:-1],
            f"CAST(approved_at AS DATE) >= {literal(test_from)} AS is_test",
            "sales",
            "assets",
        )
    )
    if dataset.filter("NOT is_test").isEmpty():
        return dataset.selectExpr(*columns, "CAST(NULL AS DOUBLE) AS predicted_level")
    features = with_features(dataset, FINANCIAL_INPUTS, training="NOT is_test")
    model = LinearRegression(labelCol="grade_level", regParam=1e-6).fit(
        features.filter("NOT is_test")
    )
    clipped_prediction = (
        f"greatest({GRADE_LEVELS[0]}, least({GRADE_LEVELS[-1]}, prediction))"
    )
    return model.transform(features).selectExpr(
        *columns, f"{clipped_prediction} AS predicted_level"
    )


def predict_downgrade_risks(
    history: DataFrame, train_before: date, test_year: int
) -> DataFrame:
    """Predict each approval's probability of a downgrade within the horizon, using logistic regression.

    The model is fitted on approvals before ``train_before``. To avoid leakage, leave at least the horizon
    between that date and the test year, so that no training label depends on a test approval.
    """
    columns = (*APPROVAL_KEY, "cohort", "downgraded")
    cohort = f"""CASE WHEN CAST(approved_at AS DATE) < {literal(train_before)} THEN 'train'
                      WHEN year(approved_at) = {test_year:d} THEN 'test' ELSE 'other' END AS cohort"""
    graded = materialize(
        history.filter("grade_level IS NOT NULL").selectExpr(
            *APPROVAL_KEY, "grade_level", "grade_label", "sales", "assets", cohort
        )
    )
    dataset = materialize(_with_history_and_label(graded))
    is_train = "cohort = 'train'"
    if (
        not dataset.filter(is_train)
        .selectExpr("any(downgraded) AND NOT every(downgraded)")
        .first()[0]
    ):
        return dataset.selectExpr(*columns, "CAST(NULL AS DOUBLE) AS probability")

    features = with_features(
        dataset.selectExpr("*", "CAST(downgraded AS DOUBLE) AS label"),
        RISK_INPUTS,
        is_train,
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(features.filter(is_train))
    scored = model.transform(features).withColumn(
        "chances", vector_to_array("probability")
    )
    return scored.selectExpr(
        *columns, f"IF(grade_level = {GRADE_LEVELS[-1]}, 0, chances[1]) AS probability"
    )


def _with_history_and_label(graded: DataFrame) -> DataFrame:
    """Add features from prior approvals and a ``downgraded`` label for a downgrade within the horizon.

    Backfilling the time of the next approval above each level avoids a self-join on approvals.
    """
    next_above = {
        f"above_{level}": following(f"IF(grade_level > {level}, approved_at, NULL)")
        for level in GRADE_LEVELS
    }
    windowed = along_time(
        graded,
        ["entity_id"],
        "approved_at",
        earlier=previous("struct(approved_at, grade_level)"),
        earlier_levels=total_before("grade_level"),
        earlier_approvals=total_before("1"),
        **next_above,
    )
    days_to_downgrade = days_between(
        "approved_at", f"element_at(array({', '.join(next_above)}), grade_level)"
    )
    return windowed.selectExpr(
        f"* EXCEPT ({', '.join(next_above)})",
        f"({days_to_downgrade} <= {DOWNGRADE_HORIZON_DAYS}) IS TRUE AS downgraded",
    )
