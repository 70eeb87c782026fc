"""How late the rows of the sale-time feed arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import functions as sf
from starmart.operators.analytics import running_max_before


def late_sale_time_rows(arrivals: DataFrame) -> DataFrame:
    """Per arrival batch: rows with a sale instant, those that came after a row
    of a newer sale, and the largest lateness in seconds.

    Streams that drop late rows should wait at least that long.
    """
    parts = [sf.trim_blanks(c) for c in ("year", "month", "day")]
    dated = arrivals.select("batch_no", "received_at", "arrival_no",
                            sf.sale_instant(*parts, "timestamp").alias("ts")).where("ts is not null")
    rows = running_max_before(dated, ["received_at", "arrival_no", "ts"], "ts", "_newest")
    late = F.col("_newest") > F.col("ts")
    seconds = F.call_function("div", sf.time_between("ts", "_newest"), F.lit(1000))
    return rows.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("dated_rows"), F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, seconds)).alias("max_late_seconds"))


# Reference SQL (DuckDB) over the raw arrival log.
LATE_SALE_TIME_ROWS_SQL = r"""
WITH t AS (SELECT batch_no, received_at, arrival_no, timestamp, trim(year, E' \t\n\x0B\f\r') AS y,
                  trim(month, E' \t\n\x0B\f\r') AS m, trim(day, E' \t\n\x0B\f\r') AS d FROM sale_time_arrivals),
i AS (SELECT *, CASE WHEN regexp_full_match(y, '[0-9]+') AND regexp_full_match(m, '[0-9]+')
        AND regexp_full_match(d, '[0-9]+') AND regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
        THEN try_strptime(y || '-' || m || '-' || d || ' ' || timestamp, '%Y-%m-%d %H:%M:%S') END AS ts FROM t),
n AS (SELECT *, max(ts) OVER (ORDER BY received_at, arrival_no, ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM i WHERE ts IS NOT NULL)
SELECT batch_no, count(*)::BIGINT AS dated_rows, count(*) FILTER (WHERE newest > ts)::BIGINT AS late_rows,
       (max(epoch_ms(newest) - epoch_ms(ts)) FILTER (WHERE newest > ts) // 1000)::BIGINT AS max_late_seconds
FROM n GROUP BY batch_no
"""
