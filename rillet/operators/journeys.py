"""How devices move through the app: steps taken in order, and items opened after they were shown."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.events import variant_text
from rillet.functions.exact_numbers import number_text
from rillet.functions.timefmt import day_of
from rillet.operators.joins import join_hot_keys

PURCHASE_STEPS = ("good_detail", "cart", "trade", "payment")
DETAIL_PAGE = "good_detail"
DEFAULT_WINDOW_MS = 24 * 60 * 60 * 1000


def step_visits(events: DataFrame, steps: list[str]) -> DataFrame:
    """Visits to the pages in ``steps`` as ``dt mid page_id ts``, once each.

    ``events`` are valid events with their ``page`` as a variant. Every day with
    any event also gets one row that is null but for ``dt``.
    """
    page_id = number_text(variant_text(F.col("page"), "$.page_id"))
    counts = F.coalesce(page_id.isin(*steps), F.lit(False))
    return events.select("dt", *[F.when(counts, value).alias(name) for name, value in [("mid", F.col("mid")), ("page_id", page_id), ("ts", F.col("ts"))]]).distinct()


def funnel(visits: DataFrame, steps: list[str], hot_rows: int = 1_000_000) -> DataFrame:
    """Devices that reach each step on each day: ``dt step page_id devices``.

    A device reaches a step at its first visit to that page after it reached the
    step before. So one time per device and day is all that passes from step to
    step, and the visits of a very busy device can be spread over many tasks.
    """
    device = F.struct("dt", "mid").alias("device")
    seen = visits.where("mid is not null").select(device, "page_id", "ts")
    reached, counts = None, []
    for number, page_id in enumerate(steps, 1):
        here = seen.where(F.col("page_id") == page_id).select("device", "ts")
        if reached is not None:
            here = join_hot_keys(here, reached, "device", hot_rows).where("ts > reached")
        reached = here.groupBy("device").agg(F.min("ts").alias("reached"))
        counts.append(reached.groupBy("device.dt").agg(F.count("*").alias("devices")).withColumn("step", F.lit(number)))
    all_steps = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(page).alias("page_id")) for n, page in enumerate(steps, 1)])
    days = visits.select("dt").distinct().select("dt", F.inline(all_steps))
    found = days.join(reduce(DataFrame.unionByName, counts), ["dt", "step"], "left")
    return found.select("dt", "step", "page_id", F.coalesce("devices", F.lit(0)).cast("long").alias("devices"))


def shown_and_opened(events: DataFrame) -> DataFrame:
    """Items that events show or open: ``partition offset pos mid ts item opening``.

    ``events`` are valid events with ``page`` and ``displays`` as variants. An
    event opens the item of its detail page (``pos`` -1) and shows those of its displays.
    """
    elements = F.coalesce(F.try_variant_get("displays", "$", "array<variant>"), F.from_json(F.lit("[]"), "array<variant>"))

    def item(holder, pos):
        return F.struct(number_text(F.try_variant_get(holder, "$.item", "string")).alias("item"), pos.cast("int").alias("pos"))

    detail = F.when(variant_text(F.col("page"), "$.page_id") == DETAIL_PAGE, F.col("page"))
    items = F.concat(F.array(item(detail, F.lit(-1))), F.transform(elements, item))
    rows = events.select("partition", "offset", "mid", "ts", F.inline(items)).where("item is not null").distinct()
    return rows.withColumn("opening", F.col("pos") < 0)


def opened_displays(items: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Displays per day and item, and how many were opened on the same device in time.

    Time is cut into stretches as long as the window. An opening that counts lies in
    the display's own stretch, where the last opening tells, or in the next one, where
    the first does. So displays meet two times per stretch and never single openings.
    """
    length = max(window_ms, 1)
    stretch = F.expr(f"(ts - pmod(ts, {length})) div {length}")
    key = ["mid", "item", "stretch"]
    opened = items.where("opening").groupBy("mid", "item", stretch.alias("stretch")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    meets = opened.select("mid", "item", F.inline(F.array(
        F.struct("stretch", F.lit(None).cast("long").alias("next_first"), "last"),
        F.struct((F.col("stretch") - 1).alias("stretch"), F.col("first").alias("next_first"), F.lit(None).cast("long").alias("last")),
    ))).groupBy(*key).agg(F.min("next_first").alias("next_first"), F.max("last").alias("last"))
    shown = items.where("not opening").withColumn("stretch", stretch)
    in_time = (F.col("last") > F.col("ts")) | (F.col("next_first") - F.col("ts") <= window_ms)
    return shown.join(meets, key, "left").groupBy(day_of(F.col("ts")).alias("dt"), "item").agg(
        F.count("*").alias("displays"), F.count_if(in_time).alias("opened")
    )
