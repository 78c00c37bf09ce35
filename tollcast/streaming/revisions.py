"""Windows that late deliveries changed after the streaming count had closed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.functions.time import add_minutes, window_start
from tollcast.operators.passes import SERIES, is_valid_pass
from tollcast.session import read_if_written
from tollcast.sources.writers import write_table
from tollcast.streaming.jobs import HOUR, pass_files, state_folder
from tollcast.streaming.windows import KEY, read_pass_stream, with_delay

COUNTS = "tollgate_id int, direction int, window_start timestamp_ntz, in_time bigint, late bigint, longest bigint"


def late_window_revisions(
    spark: SparkSession, folder: str, lateness_hours: float = 2, output_dir: str | None = None
) -> DataFrame:
    """Windows with passes delivered later than the allowed lateness: their volume without and with them.

    ``needed_lateness_seconds`` is the smallest lateness that would have left
    the window complete.  Each micro-batch writes its counts per window to a
    folder of its own, which a repeated batch overwrites, so a restart loses
    and repeats nothing.
    """
    root = output_dir or state_folder(spark, "late_window_revisions", folder, lateness_hours)
    late = F.col("_delay") > int(lateness_hours * HOUR)

    def count(batch: DataFrame, batch_id: int) -> None:
        passes = with_delay(batch.filter(is_valid_pass()))
        passes.groupBy(*SERIES, window_start("pass_time").alias("window_start")).agg(
            F.count_if(~late).alias("in_time"), F.count_if(late).alias("late"), F.max("_delay").alias("longest")
        ).write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    stream = read_pass_stream(spark, pass_files(folder)).writeStream.foreachBatch(count)
    stream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    windows = read_if_written(spark, f"{root}/counts", COUNTS).groupBy(*KEY).agg(
        F.sum("in_time").alias("volume_before"),
        F.sum(F.col("in_time") + F.col("late")).alias("volume_after"),
        F.max("longest").alias("needed_lateness_seconds"),
    )
    revised = windows.where("volume_after > volume_before").select(
        *KEY, add_minutes("window_start", 20).alias("window_end"), "volume_before", "volume_after", "needed_lateness_seconds"
    )
    return write_table(revised, f"{root}/revisions")


LATE_WINDOW_REVISIONS_SQL = """
SELECT tollgate_id, direction, window_start, window_start + INTERVAL 20 MINUTE AS window_end,
       count(*) FILTER (WHERE delay <= 7200)::BIGINT AS volume_before, count(*)::BIGINT AS volume_after,
       max(delay)::BIGINT AS needed_lateness_seconds
FROM (SELECT tollgate_id, direction, time_bucket(INTERVAL 20 MINUTE, pass_time) AS window_start,
             ceil(date_diff('microsecond', pass_time, received_at) / 1e6) AS delay
      FROM toll_passes WHERE pass_time IS NOT NULL AND tollgate_id >= 1 AND direction IN (0, 1))
GROUP BY ALL HAVING max(delay) > 7200
"""
