"""Hold out the latest stored month as the test set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farelake.months import Month, distinct_months, stored_month_filter


def latest_month(fact: DataFrame) -> Month | None:
    """Return the latest month that has any rows, valid or not."""
    return max(distinct_months(fact), default=None)


def split_train_test(
    trips: DataFrame, month: Month | None
) -> tuple[DataFrame, DataFrame]:
    """Split trips into training and test sets, using those stored in `month` as the test set."""
    is_test = stored_month_filter([month] if month else [])
    return trips.filter(~is_test), trips.filter(is_test)


def add_null_prediction(trips: DataFrame, column: str) -> DataFrame:
    """Add a null prediction column, as a fallback when there is no training data."""
    return trips.withColumn(column, lit(None).cast("double"))
