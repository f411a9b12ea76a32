"""Contents of the dimensions that don't come from the shop's data."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.plans.dims import dim_calendar
from shoplens.plans.rfm import rfm_legend, segment_of


def test_calendar_has_every_day_once(spark):
    rows = dim_calendar(spark, dt.date(2023, 12, 30), dt.date(2024, 3, 1)).orderBy("date").collect()
    assert [r.date for r in rows] == [dt.date(2023, 12, 30) + dt.timedelta(i) for i in range(63)]
    assert tuple(rows[0]) == (dt.date(2023, 12, 30), 2023, 202312, dt.date(2023, 12, 31))
    assert tuple(rows[61]) == (dt.date(2024, 2, 29), 2024, 202402, dt.date(2024, 2, 29))
    assert rows[-1].month_end == dt.date(2024, 3, 31)


def test_legend_explains_every_segment_that_scores_lead_to(spark):
    legend = rfm_legend(spark).collect()
    assert sorted(r.segment_rank for r in legend) == list(range(1, 13))
    assert len({r.segment for r in legend}) == 12
    assert all(r.description and r.recommendation for r in legend)
    scores = spark.createDataFrame([(r, f) for r in range(6) for f in range(6)], "r int, f int")
    segment, rank = segment_of(F.col("r"), F.col("f"))
    reached = {tuple(row) for row in scores.select(segment, rank).distinct().collect()}
    assert reached <= {(r.segment, r.segment_rank) for r in legend}
    assert len(reached) == 11  # "At risk" comes before "Can't lose" and takes all of its scores
