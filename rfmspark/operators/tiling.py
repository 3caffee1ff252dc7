"""Equal-count tiles over all rows, without a window that holds them in one task.

The rows are sorted across partitions by metric and id. A row's place is its
place in its partition plus the sizes of the partitions before it, and the place
alone gives the tile. Only the partitions' sizes reach Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .materialize import materialize

#: ``monotonically_increasing_id`` keeps the partition above this bit and the place in it below.
PARTITION_BIT = 33


def tile_of_place(place: Column, size: Column, buckets: int) -> Column:
    """NTILE tile (1-based) of a zero-based place among ``size`` rows: the first ``size % buckets`` tiles hold one more."""
    least, longer = F.floor(size / buckets), size % buckets
    edge = longer * (least + 1)
    late = longer + F.floor((place - edge) / F.greatest(least, F.lit(1)))
    return (F.when(place < edge, F.floor(place / (least + 1))).otherwise(late) + 1).cast("int")


def tile_starts(n: int, buckets: int) -> list[int]:
    """Zero-based first places of the tiles from the second on, as far as ``n`` rows fill them."""
    least, longer = divmod(n, buckets)
    return [t * least + min(t, longer) for t in range(1, min(buckets, n))]


def with_places(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``_place``: each row's zero-based place when all rows are sorted by ``order``."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(ranged.withColumn("_number", F.monotonically_increasing_id()))
    partition = F.shiftright("_number", PARTITION_BIT)
    sizes = numbered.groupBy(partition.alias("partition")).count().collect()
    before, total = {}, 0
    for row in sorted(sizes, key=lambda r: r.partition):
        before[row.partition] = total - (row.partition << PARTITION_BIT)
        total += row["count"]
    shifts = F.array(*[F.lit(before.get(k, 0)).cast("long") for k in range(max(before, default=0) + 1)])
    place = F.col("_number") + F.element_at(shifts, (partition + 1).cast("int"))
    return numbered.withColumn("_place", place).drop("_number")


def ntile_columns(
    df: DataFrame,
    specs: Sequence[tuple[str, str, bool]],
    id_col: str,
    buckets: int = 4,
    split_ties: bool = True,
    by: str | None = None,
) -> DataFrame:
    """Add one tile column per ``(metric, output, reverse)`` spec.

    ``reverse`` gives ``buckets + 1 - tile``, so the first rows score highest.
    With ``split_ties`` ties on a metric are split by ``id_col`` (both sorted
    ascending, NULL last), exactly as ``ntile(k)`` over that order does.
    Without it every tied row takes the tile of its tie's first row.  With
    ``by`` the tiles are cut separately inside each group of that column.
    """
    columns = df.columns
    groups = [by] if by else []
    for metric, output, reverse in specs:
        df = with_places(df, [F.asc_nulls_last(c) for c in (*groups, metric, id_col)])
        df = _with_group(df, groups, {"_first": F.min("_place"), "_size": F.count(F.lit(1))})
        if not split_ties:
            df = _with_group(df, [*groups, metric], {"_tie": F.min("_place")})
        place = F.col("_place" if split_ties else "_tie") - F.col("_first")
        tile = tile_of_place(place, F.col("_size"), buckets)
        columns = [*columns, output]
        df = df.withColumn(output, (buckets + 1 - tile).cast("int") if reverse else tile).select(*columns)
    return df


def ntile_columns_in_groups(
    df: DataFrame, specs: Sequence[tuple[str, str, bool]], id_col: str, by: str, buckets: int = 4, accuracy: int = 10_000,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`ntile_columns` with ``by``, without sorting or moving the rows.

    For few large groups, in which each id stands once, and numbers of at most
    two decimals. All groups share one division of the numbers into bins, so
    that each group's counts by bin tell in which bin a tile begins. The few
    rows there are ranked exactly, and every row is then compared with the first
    row of each tile.

    ``spans`` may hold the same ids and numbers in fewer rows, each with an array
    of the groups where they stand. It is read instead, three times, and ``df`` once.
    """
    spans = df.withColumn(by, F.array(by)) if spans is None else spans
    ids = spans.agg(F.min(id_col).alias("least"), F.max(id_col).alias("most")).first()
    least, span = ids.least or 0, (ids.most or 0) - (ids.least or 0) + 2
    part = F.coalesce(F.col(id_col) - F.lit(least), F.lit(span - 1)) / F.lit(float(span))
    metrics = list(dict.fromkeys(m for m, _, _ in specs))
    # Numbers in the order of metric and id; rows may share one, but are never in the wrong order.
    numbers = {f"_number_{m}": F.coalesce(F.rint(F.col(m).cast("double") * 100) + part, F.lit(1e300)) for m in metrics}
    bins = max(2, accuracy // 10)
    cuts = spans.agg(*[F.percentile_approx(n, [k / bins for k in range(1, bins)], accuracy) for n in numbers.values()]).first()
    binned = Bucketizer(
        splitsArray=[[-math.inf, *sorted({0.0, *(c or [])}), math.inf] for c in cuts], inputCols=list(numbers), outputCols=[f"_bin_{m}" for m in metrics]
    ).transform(spans.withColumns(numbers))
    values = binned.select(F.col(by).alias("_groups"), F.col(id_col).alias("_id"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("_metric"), F.col(f"_bin_{m}").cast("int").alias("_bin"), F.col(m).cast("decimal(20,2)").alias("_value"))
        for k, m in enumerate(metrics)
    ])))

    counts = values.select(F.explode("_groups").alias("_group"), "_metric", "_bin").groupBy("_group", "_metric", "_bin").agg(F.count("*").alias("_n"))
    group = Window.partitionBy("_group", "_metric")
    size = F.sum("_n").over(group)
    placed = counts.select("*", size.alias("_size"), (F.sum("_n").over(group.orderBy("_bin")) - F.col("_n")).alias("_before"))
    tiles = placed.withColumn("_tile", F.explode(F.array(*map(F.lit, range(1, buckets)))))
    start = F.col("_tile") * F.floor(F.col("_size") / buckets) + F.least("_tile", F.col("_size") % buckets) - F.col("_before")
    begins = materialize(tiles.withColumn("_start", start).where("_start >= 0 AND _start < _n").select("_group", "_metric", "_bin", "_tile", "_start"))

    close = values.join(F.broadcast(begins.select("_metric", "_bin").distinct()), ["_metric", "_bin"], "left_semi")
    wanted = F.broadcast(begins.withColumnsRenamed({"_group": "_of", "_metric": "_m", "_bin": "_b"}))
    near = close.withColumn("_group", F.explode("_groups")).join(wanted, F.expr("_metric = _m AND _bin = _b AND _group <=> _of"))
    order = Window.partitionBy("_group", "_metric", "_tile").orderBy(F.asc_nulls_last("_value"), F.asc_nulls_last("_id"))
    first = near.withColumn("_rank", F.row_number().over(order)).where("_rank - 1 = _start")

    def place(value: Column, row_id: Column) -> Column:
        return F.struct(value.isNull().alias("last"), value.alias("value"), row_id.isNull().alias("last_id"), row_id.alias("id"))

    edges = materialize(first.groupBy("_group").agg(*[
        F.max(F.when((F.col("_metric") == k) & (F.col("_tile") == t), place(F.col("_value").cast(df.schema[m].dataType), F.col("_id")))).alias(f"_edge_{k}_{t}")
        for k, m in enumerate(metrics) for t in range(1, buckets)
    ]))

    def reached(metric: str, tile: int) -> Column:
        edge = F.col(f"_edge_{metrics.index(metric)}_{tile}")
        return F.coalesce(place(F.col(metric), F.col(id_col)) >= edge, F.lit(False)).cast("int")

    added = {}
    for metric, output, reverse in specs:
        tile = sum((reached(metric, t) for t in range(1, buckets)), F.lit(1))
        added[output] = (buckets + 1 - tile if reverse else tile).cast("int")
    return df.join(F.broadcast(edges), F.col(by).eqNullSafe(F.col("_group")), "left").withColumns(added).select(*df.columns, *added)


def _with_group(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Add measures of each row's group; NULL keys form groups as well."""
    measured = [c.alias(name) for name, c in measures.items()]
    if not keys:
        values = df.agg(*measured).first()
        return df.withColumns({name: F.lit(values[name]) for name in measures})
    found = df.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(*measured)
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return df.join(found, same).drop(*[f"_of_{k}" for k in keys])


def approximate_ntile_columns(
    df: DataFrame, specs: Sequence[tuple[str, str, bool]], id_col: str, buckets: int = 4, accuracy: int = 10_000
) -> DataFrame:
    """Like :func:`ntile_columns`, with tile edges from quantile sketches of all rows instead of a sort.

    An edge lies within about ``2 / accuracy`` of the rows from the exact one;
    only rows between the two change their tile, by one.
    """
    n = df.count()
    starts = tile_starts(n, buckets)
    if not starts:
        return df.withColumns({o: F.lit(buckets if reverse else 1) for _, o, reverse in specs})
    last = F.lit(1e300)
    value = {m: F.coalesce(F.col(m).cast("double"), last) for m, _, _ in specs}
    number = F.coalesce(F.col(id_col), F.lit(2**63 - 1))
    shares = [(s + 1) / n for s in starts]
    edges = df.agg(*[F.percentile_approx(v, shares, accuracy).alias(m) for m, v in value.items()]).first()
    pairs = [(m, e) for m in value for e in sorted(set(edges[m]))]
    counts = df.agg(
        *[F.count_if(value[m] < e).alias(f"below_{k}") for k, (m, e) in enumerate(pairs)],
        *[F.count_if(value[m] == e).alias(f"equal_{k}") for k, (m, e) in enumerate(pairs)],
    ).first()
    wanted = []
    for m in value:
        for edge, start in zip(edges[m], starts, strict=True):
            k = pairs.index((m, edge))
            share = (start + 1 - counts[f"below_{k}"]) / max(1, counts[f"equal_{k}"])
            wanted.append((m, edge, min(1.0, max(0.0, share))))
    ids = df.agg(
        *[F.percentile_approx(F.when(value[m] == e, number), s, accuracy).alias(f"id_{k}") for k, (m, e, s) in enumerate(wanted)]
    ).first()
    added = {}
    for metric, output, reverse in specs:
        tile = F.lit(1)
        for k, (m, edge, _) in enumerate(wanted):
            if m == metric:
                reached = (value[m] > edge) | ((value[m] == edge) & (number >= ids[f"id_{k}"]))
                tile = tile + reached.cast("int")
        added[output] = (buckets + 1 - tile if reverse else tile).cast("int")
    return df.withColumns(added)
