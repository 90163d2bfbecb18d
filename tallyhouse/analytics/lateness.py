"""Late-arriving data metrics: the lag from transaction date to landing shows how long monthly revenue can change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, trunc, when


def lateness_by_month(silver_df: DataFrame) -> DataFrame:
    """Return row counts by lag bucket and the exact 99th percentile of non-negative lags, in days, per load month.

    The window functions run over a histogram with one row per lag, so partition size is bounded by the date range.
    """
    load_date = col("landed_at").cast("date")
    histogram_df = silver_df.groupBy(
        trunc(load_date, "month").alias("load_month"),
        datediff(load_date, "transaction_date").alias("lag"),
    ).count()
    lag = col("lag")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    month_window = Window.partitionBy("load_month")
    covers_99_percent = (
        count_where(lag >= 0).over(month_window.orderBy(lag)) * 100
        >= count_where(lag >= 0).over(month_window) * 99
    )
    return (
        histogram_df.withColumn("is_tail", (lag >= 0) & covers_99_percent)
        .groupBy("load_month")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(lag.isNull()).alias("undated_rows"),
            count_where(lag < 0).alias("future_rows"),
            count_where(lag.between(0, 1)).alias("on_time_rows"),
            count_where(lag.between(2, 30)).alias("late_rows"),
            count_where(lag > 30).alias("very_late_rows"),
            F.min(when(col("is_tail"), lag)).alias("p99_lag_days"),
        )
    )
