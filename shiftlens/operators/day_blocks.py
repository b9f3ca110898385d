"""Sums per day and over blocks of days, from which any selection of production rows is quickly summed.

Each selection meets the smallest sums that tell its rows apart.  If it names
neither products nor operators, these are sums by shift and downtime reason, of
which a plant has few a day however many records it has.

Selections and sums meet by plant and period of PERIOD_DAYS days, and the sums of a
period are stored together.  So a selection is repeated per period and not per day,
and what it selects is summed where it is found, before anything is sent on.

Selections over all plants take their sums by shift and reason from blocks of 1,
2, 4 days, and so on.  A range of days is made up of few such blocks, at most two
of each length, so a year takes about a dozen joined blocks instead of 365 days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.columns import measure_sums
from shiftlens.operators.requests import LIST_COLUMNS, UNDATED, list_admits
from shiftlens.schema import MEASURE_ALIASES
from shiftlens.sources.tables import stored

DIMENSIONS = ("Shift", "Product_Name", "Downtime_Reason")
SUMS = ("rows", *MEASURE_ALIASES)

PERIOD_DAYS = 32

# The block that holds all days and the undated rows, for selections without a range.
WHOLE = -1


@dataclass(frozen=True)
class DaySums:
    """Stored sums of production rows: per plant and day by all dimensions and by few, and of all plants per block of days.

    ``workplaces`` holds the plants of every operator.
    """

    daily: DataFrame
    workplaces: DataFrame
    plant_days: DataFrame
    every_day: DataFrame
    blocks: DataFrame
    levels: int


def _added(rows: DataFrame, *keys: str | Column) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(s).alias(s) for s in SUMS), F.min("first_day").alias("first_day"),
                                   F.max("last_day").alias("last_day"))


def _number(day: Column) -> Column:
    return F.unix_date(day)


def _day(day: dt.date | None) -> Column:
    return F.lit(day and day.isoformat()).cast("date")


def _period(day: Column) -> Column:
    return F.floor(_number(day) / PERIOD_DAYS)


def _whole() -> Column:
    return F.array(F.struct(F.lit(WHOLE).alias("level"), F.lit(0).cast("bigint").alias("block")))


def _lists(*columns: str) -> Column:
    """Whether a selection's lists for ``columns`` admit a row."""
    admitted = F.lit(True)
    for values, column in LIST_COLUMNS:
        if column in columns:
            admitted = admitted & list_admits(F.col(values), F.col(column))
    return admitted


def day_sums(rows: DataFrame) -> DaySums:
    """Sum ``rows`` per plant and day and for all plants per block of days, and store the sums."""
    first_day = F.to_date("Date")
    day = F.coalesce(first_day, _day(UNDATED))
    placed = rows.select("plant_id", _period(day).alias("period"), first_day.alias("first_day"), day.alias("day"),
                         "Machine_Operator_ID", *DIMENSIONS, *MEASURE_ALIASES.values()).repartition("plant_id", "period")
    daily = placed.groupBy("plant_id", "period", "first_day", "day", "Machine_Operator_ID", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("rows"), *measure_sums(MEASURE_ALIASES))
    daily = stored(daily.withColumn("last_day", F.col("first_day")), "daily_sums")
    span = daily.agg(F.date_diff(F.max("first_day"), F.min("first_day")).alias("days")).first()["days"] or 0
    levels = span.bit_length() + 1

    workplaces = stored(daily.select(F.col("Machine_Operator_ID").alias("works"), F.col("plant_id").alias("works_in")).distinct(),
                        "workplaces")
    plant_days = stored(_added(daily, "plant_id", "period", "day", "Shift", "Downtime_Reason")
                        .repartition("plant_id", "period"), "plant_days")
    every_day = stored(_added(daily, "period", "day", *DIMENSIONS).repartition("period"), "every_day")
    sizes = F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda level: F.struct(
        level.alias("level"), F.floor(_number(F.col("day")) / F.pow(F.lit(2), level)).alias("block")))
    placed = _added(plant_days, "day", "Shift", "Downtime_Reason").withColumn("at", F.explode(
        F.concat(_whole(), F.when(F.col("first_day").isNotNull(), sizes).otherwise(F.array()))))
    blocks = stored(_added(placed, "at.level", "at.block", "Shift", "Downtime_Reason"), "day_blocks")
    return DaySums(daily, workplaces, plant_days, every_day, blocks, levels)


def covering_blocks(start: Column, end: Column, levels: int) -> Column:
    """The blocks (level, block) that make up the days from ``start`` to ``end``, both included."""
    def step(state: Column, level: Column) -> Column:
        first, after = state["first"], state["after"]

        def odd(number: Column, block: Column) -> Column:
            taken = F.array(F.struct(level.alias("level"), block.alias("block")))
            return F.filter(taken, lambda _: (first < after) & (F.pmod(number, F.lit(2)) == 1))

        return F.struct(F.ceil(first / 2).alias("first"), F.floor(after / 2).alias("after"),
                        F.concat(state["found"], odd(first, first), odd(after, after - 1)).alias("found"))

    none = F.array().cast("array<struct<level: int, block: bigint>>")
    begin = F.struct(_number(start).cast("bigint").alias("first"), (_number(end) + 1).cast("bigint").alias("after"),
                     none.alias("found"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(levels - 1)), begin, step, lambda state: state["found"])


def selection_sums(sums: DaySums, selections: DataFrame, key: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Sums of the rows that each selection selects, per ``key`` of the selection and dimensions ``by``.

    ``selections`` holds plant_id, start_date, end_date, shifts, products,
    operators and reasons, as saved report requests do.  Selections without
    rows are left out.
    """
    wanted = selections.select(F.struct(*key).alias("key"), F.col("plant_id").alias("of_plant"), "start_date", "end_date",
                               *(c for c, _ in LIST_COLUMNS))
    ranged = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    first, last = (_day(d) for d in sums.daily.agg(F.min("first_day"), F.max("first_day")).first())
    start, end = F.greatest("start_date", first), F.least("end_date", last)
    # Without a range, a selection takes all days and the undated rows.
    periods = F.when(~ranged, F.concat(F.coalesce(F.sequence(_period(first), _period(last)), F.array().cast("array<bigint>")),
                                       F.array(_period(_day(UNDATED))))) \
        .when(start <= end, F.sequence(_period(start), _period(end)))
    in_range = ~ranged | F.coalesce(F.col("first_day").between(F.col("start_date"), F.col("end_date")), F.lit(False))
    columns = ["key", *by, *SUMS, "first_day", "last_day"]

    def joined(chosen: DataFrame, table: DataFrame, same: Column, *lists: str) -> DataFrame:
        """The sums in ``table`` that the chosen selections select."""
        return chosen.join(table, same & in_range).where(_lists(*lists)).select(*columns)

    in_period = F.col("in_period") == F.col("period")
    every = wanted.where("of_plant is null")
    # A selection by operator over all plants is one of each operator in each of their plants, which may be null.
    named = every.withColumn("operator", F.explode(F.array_distinct("operators"))).join(
        sums.workplaces, F.col("operator").eqNullSafe(F.col("works"))).withColumns(
        {"of_plant": F.col("works_in"), "operators": F.array("operator")})
    own = wanted.where("of_plant is not null").unionByName(named.select(*wanted.columns)).withColumn(
        "in_period", F.explode(periods))
    of_plant = F.col("of_plant").eqNullSafe(F.col("plant_id")) & in_period
    plain = F.lit("Product_Name" not in by) & F.col("operators").isNull() & F.col("products").isNull()
    found = [joined(own.where(~plain), sums.daily, of_plant, "Machine_Operator_ID", *DIMENSIONS)]
    others = every.where("operators is null").withColumn("in_period", F.explode(periods))
    of_product = others.withColumn("product", F.explode(F.array_distinct("products")))
    found.append(joined(of_product, sums.every_day, in_period & F.col("product").eqNullSafe(F.col("Product_Name")),
                        "Shift", "Downtime_Reason"))
    if "Product_Name" in by:
        found.append(joined(others.where("products is null"), sums.every_day, in_period, "Shift", "Downtime_Reason"))
    else:
        found.append(joined(own.where(plain), sums.plant_days, of_plant, "Shift", "Downtime_Reason"))
        covered = F.when(~ranged, _whole()).when(start <= end, covering_blocks(start, end, sums.levels))
        blocks = every.where("operators is null and products is null").withColumn("at", F.explode(covered)).join(
            sums.blocks, (F.col("at.level") == F.col("level")) & (F.col("at.block") == F.col("block")))
        found.append(blocks.where(_lists("Shift", "Downtime_Reason")).select(*columns))
    return _added(reduce(DataFrame.unionByName, found), "key", *by).select("key.*", *by, *SUMS, "first_day", "last_day")
