"""Pairwise Pearson correlation between tickers, computed as blocked Gram matrices.

All-pairs correlation is quadratic: T tickers over D dates is T^2 * D products.
A self-join on date would materialise every one of them as a row.  Instead the
tickers are hashed into B blocks; each block is laid out once as a dense
date x ticker matrix (one row of float64 bytes) and stored, and one task per
tile pair ``(i, j), i <= j`` reads its two blocks and forms all six pairwise sums
(counts, sums, sums of squares, cross products) with matrix products.  Blocks are
read from where they are stored, not shuffled, so disk holds each once.  Each
task emits final ``(stock_1, stock_2, correlation)`` rows, so the output is
the only quadratic data that exists.

A tile spans the whole trading calendar.  The calendar is bounded by the
span of trading days (a few thousand dates), so a block's size is set from it:
``block_tickers * calendar_dates`` cells stay under a fixed budget, and so do the
``block_tickers ** 2`` pairs of a tile; the number of blocks grows with the number of
tickers.  Blocks are filled batch by batch and tiles are computed and returned in
parts, so a task's memory depends on that budget alone, however many tickers there are.

Pairs use exactly the dates on which both series have a value.  Pairs with
fewer than two such dates, or zero variance on them, are left out; a present
diagonal is exactly 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.config import bounded_broadcast, broadcast_rows_limit, ship_by_value, stored
from barlytics.functions.keys import symbol_key, ticker_key
from barlytics.operators.clusters import correlation_clusters
from barlytics.operators.ranking import top_k_per_group
from barlytics.operators.returns import daily_returns

ship_by_value(__name__)

PAIR_SCHEMA = "stock_1 string, stock_2 string, correlation double"

# Dense cells (tickers x dates) one block may hold, and pairs one tile may hold; a task
# holds two blocks and one tile.  Overridable per session with this key.
BLOCK_CELLS_KEY = "barlytics.correlation.blockCells"
DEFAULT_BLOCK_CELLS = 8_000_000
# Fewest tickers per block when blocks are split only to keep cores busy.
MIN_BLOCK_TICKERS = 32
# Tickers on each side of the part of a tile that is computed at once.
PART_TICKERS = 512
# Pairs returned at once.
PART_PAIRS = 250_000


def calendar(usable: DataFrame) -> DataFrame:
    """Distinct dates of usable bars, numbered 0.. in date order.

    The numbering window has no partition key; it runs over one row per
    trading date, which the trading calendar bounds.
    """
    dates = usable.select("date").distinct()
    return dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("idx"))


def align_closes(usable: DataFrame) -> DataFrame:
    """Every ticker's close on every calendar date, NULL where it has no bar.

    The (ticker, date) grid is generated per ticker by exploding the calendar
    index range and joining the numbered calendar back (an equi-join on the
    index, broadcast when the date count allows), then the closes are attached
    with a left join on (ticker, date).
    """
    bars, cal, _, n_dates = sized_calendar(usable)
    tickers = bars.select("ticker").distinct()
    grid = tickers.select("ticker", F.explode(F.sequence(F.lit(0), F.lit(n_dates - 1))).alias("idx"))
    dated = grid.join(cal, "idx").select("ticker", "date")
    return dated.join(bars.select("ticker", "date", "close"), ["ticker", "date"], "left")


def _block_tickers(n_dates: int, block_cells: int) -> int:
    """Most tickers a block may hold so that its cells and the pairs of two blocks keep to the budget."""
    return max(MIN_BLOCK_TICKERS, min(block_cells // max(n_dates, 1), math.isqrt(block_cells)))


def _plan_blocks(n_tickers: int, n_dates: int, parallelism: int, block_cells: int) -> int:
    """Number of ticker blocks.

    At least enough that a block fits the cell budget; more, up to blocks of
    ``MIN_BLOCK_TICKERS``, while there are fewer tile pairs than twice the
    cores.  Each block is replicated once per block, so the count is kept as
    low as memory and parallelism allow.
    """
    by_size = math.ceil(n_tickers / _block_tickers(n_dates, block_cells))
    by_tasks = math.ceil((math.sqrt(8 * 2 * parallelism + 1) - 1) / 2)
    by_tasks = min(by_tasks, math.ceil(n_tickers / MIN_BLOCK_TICKERS))
    return max(1, by_size, by_tasks)


def _dense(batches: Iterator[pd.DataFrame], n_dates: int, aligned: bool, shift: bool):
    """Lay one block's rows out as a (tickers x dates) matrix, NaN where missing."""
    columns: dict[str, int] = {}
    x = np.full((MIN_BLOCK_TICKERS, n_dates), np.nan)
    # Per cell: -1 without a bar, else whether later dates without one return 0.
    carry = np.full(x.shape, -1, np.int8)
    for rows in batches:
        tickers = rows["ticker"].to_numpy()
        for name in pd.unique(tickers):
            columns.setdefault(name, len(columns))
        if len(columns) > len(x):
            more = max(len(columns), len(x) * 5 // 4) - len(x)
            x = np.concatenate([x, np.full((more, n_dates), np.nan)])
            carry = np.concatenate([carry, np.full((more, n_dates), -1, np.int8)])
        at = np.fromiter(map(columns.__getitem__, tickers), np.int64, len(tickers)), rows["idx"].to_numpy(dtype=np.int64)
        x[at] = rows["value"].to_numpy(dtype=np.float64, na_value=np.nan)
        carry[at] = rows["carry"].to_numpy(dtype=np.float64, na_value=0.0) == 1.0
    names = np.array(sorted(columns), dtype=object)
    order = [columns[name] for name in names]
    x = x[order]
    for series, known in zip(x, order):
        if aligned:
            # Between bars a series repeats its last filled close: a 0 return when
            # that close is known and non-zero, missing otherwise.
            bar = carry[known] >= 0
            last = np.maximum.accumulate(np.where(bar, np.arange(n_dates), -1))
            series[(last >= 0) & ~bar & (carry[known][last] == 1)] = 0.0
        if shift:
            # Subtract each series' first value: correlation is shift-invariant,
            # the sums lose less precision, and a constant series becomes exact zeros.
            filled = np.flatnonzero(~np.isnan(series))
            if len(filled):
                series -= series[filled[0]]
    return names, x


def _pair_sums(a: np.ndarray, b: np.ndarray):
    """Per pair of columns, over the dates both have: count, sums, sums of squares, cross products."""
    ma, mb = (~np.isnan(a)).astype(np.float64), (~np.isnan(b)).astype(np.float64)
    a0, b0 = np.nan_to_num(a), np.nan_to_num(b)
    return ma.T @ mb, a0.T @ mb, ma.T @ b0, (a0 * a0).T @ mb, ma.T @ (b0 * b0), a0.T @ b0


def _pair_stats(a: np.ndarray, b: np.ndarray):
    n, sa, sb, saa, sbb, sab = _pair_sums(a, b)
    with np.errstate(divide="ignore", invalid="ignore"):
        va = saa - sa * sa / n
        vb = sbb - sb * sb / n
        cov = sab - sa * sb / n
        corr = np.clip(cov / np.sqrt(va * vb), -1.0, 1.0)
        unsure = (n >= 2) & ~((va > 1e-9 * saa) & (vb > 1e-9 * sbb))
    ok = (n >= 2) & ~unsure & ~np.isnan(corr)
    # Sums cannot tell a constant series from one that barely moves: such pairs are
    # computed again from their two columns.  Series that are 0 on all shared dates, as
    # returns are after a ticker's last bar, and wholly constant ones never qualify.
    unsure &= (saa > 0) & (sbb > 0) & _varies(a)[:, None] & _varies(b)[None, :]
    for i, j in np.argwhere(unsure):
        shared = ~np.isnan(a[:, i]) & ~np.isnan(b[:, j])
        x, y = a[shared, i], b[shared, j]
        if np.ptp(x) > 0 and np.ptp(y) > 0:
            x, y = x - x.mean(), y - y.mean()
            corr[i, j] = np.clip((x @ y) / np.sqrt((x @ x) * (y @ y)), -1.0, 1.0)
            ok[i, j] = not np.isnan(corr[i, j])
    return ok, corr


def _varies(x: np.ndarray) -> np.ndarray:
    """Per column, whether it has two different values."""
    return np.where(np.isnan(x), -np.inf, x).max(0) > np.where(np.isnan(x), np.inf, x).min(0)


BLOCK_SCHEMA = "sector string, blocks int, block int, tickers array<string>, cells binary"


def _pack_blocks(n_dates: int, aligned: bool, shift: bool):
    """Lay each block out once as a dense (tickers x dates) float64 matrix, NaN where missing."""

    def pack(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, x = _dense(batches, n_dates, aligned, shift)
        cells = x.astype("<f8", copy=False).tobytes()
        del x
        sector, blocks, block = key
        yield pd.DataFrame(
            {"sector": [sector], "blocks": [int(blocks)], "block": [int(block)], "tickers": [list(names)], "cells": [cells]}
        )

    return pack


def _unpack(batches: Iterator[pd.DataFrame], n_dates: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The blocks of one tile by number: their tickers and a (dates x tickers) matrix."""
    blocks = {}
    for rows in batches:
        for block, tickers, cells in zip(rows["block"], rows["tickers"], rows["cells"]):
            names = np.asarray(tickers, dtype=object)
            blocks[int(block)] = names, np.frombuffer(cells, dtype="<f8").reshape(len(names), n_dates).T
    return blocks


def _parts(n: int, size: int = PART_TICKERS) -> list[slice]:
    return [slice(k, min(k + size, n)) for k in range(0, n, size)]


def _strongest(ok: np.ndarray, corr: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest known correlations of each row; columns are in ticker order, which settles ties."""
    ranked = np.where(ok, np.round(corr, 12), -np.inf)
    first = np.argsort(-ranked, axis=1, kind="stable")[:, :k]
    chosen = np.zeros_like(ok)
    np.put_along_axis(chosen, first, True, axis=1)
    return ok & chosen


def _correlate_tiles(n_dates: int, best: int | None, columns: list[str]):
    def kernel(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sector, bi, bj = key[0], int(key[1]), int(key[2])
        blocks = _unpack(batches, n_dates)
        if bi not in blocks or bj not in blocks:  # no ticker hashed into one of them
            return
        (names_a, a), (names_b, b) = blocks[bi], blocks[bj]
        ok, corr = np.empty((len(names_a), len(names_b)), dtype=bool), np.empty((len(names_a), len(names_b)))
        for i in _parts(len(names_a)):
            for j in _parts(len(names_b)):
                if bi == bj and j.start < i.start:
                    ok[i, j], corr[i, j] = ok[j, i].T, corr[j, i].T
                else:
                    ok[i, j], corr[i, j] = _pair_stats(a[:, i], b[:, j])
        if bi == bj:
            np.fill_diagonal(corr, 1.0)
            if best is not None:
                np.fill_diagonal(ok, False)
        for one, two, known, r in [(names_a, names_b, ok, corr), (names_b, names_a, ok.T, corr.T)][: 1 + (bi != bj)]:
            for rows in _parts(len(one), max(1, PART_PAIRS // len(two))):
                chosen = known[rows] if best is None else _strongest(known[rows], r[rows], best)
                i, j = np.nonzero(chosen)
                part = {"sector": sector, "stock_1": one[rows][i], "stock_2": two[j], "correlation": r[rows][i, j]}
                yield pd.DataFrame(part)[columns]

    return kernel


def _joined_tiles(kernel):
    """Run a tile kernel on every row of two joined blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for bi, bj, *sides in zip(*(rows[c] for c in ("bi", "bj", "tickers_i", "tickers_j", "cells_i", "cells_j"))):
                pair = pd.DataFrame({"block": [bi, bj], "tickers": sides[:2], "cells": sides[2:]})
                yield from kernel((None, bi, bj), iter([pair]))

    return run


SUM_COLUMNS = ["days", "sum_1", "sum_2", "squares_1", "squares_2", "products"]


def _sum_tiles(n_dates: int):
    """Sums of every unordered pair of two blocks' tickers that share a date, each ticker's pair with itself included."""

    def kernel(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bi, bj = int(key[1]), int(key[2])
        blocks = _unpack(batches, n_dates)
        if bi not in blocks or bj not in blocks:  # no ticker hashed into one of them
            return
        (names_a, a), (names_b, b) = blocks[bi], blocks[bj]
        for p in _parts(len(names_a)):
            for q in _parts(len(names_b)):
                if bi != bj or p.start <= q.start:
                    yield _sum_rows(names_a[p], names_b[q], _pair_sums(a[:, p], b[:, q]), bi == bj and p == q)

    return kernel


def _sum_rows(names_a: np.ndarray, names_b: np.ndarray, sums: tuple, same: bool) -> pd.DataFrame:
    """One row per pair that shares a date, its lesser ticker first; of the ``same`` tickers' pairs, each once."""
    i, j = np.nonzero(np.triu(sums[0]) if same else sums[0])
    one, two = names_a[i], names_b[j]
    swap = one > two
    out = {"stock_1": np.where(swap, two, one), "stock_2": np.where(swap, one, two)}
    values = [s[i, j] for s in sums]
    for left, right in ((1, 2), (3, 4)):
        values[left], values[right] = np.where(swap, values[right], values[left]), np.where(swap, values[left], values[right])
    return pd.DataFrame(out | dict(zip(SUM_COLUMNS, values)))


def pairwise_correlation(
    series: DataFrame,
    aligned: bool,
    shift: bool,
    n_tickers: int,
    n_dates: int,
    best: int | None = None,
    sectors: DataFrame | None = None,
    sums: bool = False,
) -> DataFrame:
    """All ordered-pair correlations of ``series`` rows (ticker, idx, value[, carry]).

    ``idx`` numbers the ``n_dates`` calendar dates.  With ``aligned`` the series
    is filled on calendar dates between bars (see :func:`aligned_return_series`).

    With ``best`` each tile emits only a ticker's ``best`` highest correlations
    with other tickers, so the full result never exists; the highest of all are
    among them.  With ``sectors``, distinct (ticker, sector) rows, only tickers
    of one sector are compared, once per sector they share; the result then has
    ``sector`` as its first column.

    With ``sums`` the result is not the correlations but the sums they come from,
    one row per unordered pair (``stock_1 <= stock_2``).

    Two stages: each block of tickers is packed once into a dense matrix (one
    row of float64 bytes per block), then every pair of blocks forms the sums of its
    tickers.  Without ``sectors`` the blocks are stored and each pair is read from there;
    the few blocks of one sector are shuffled to their pairs.
    """
    spark = series.sparkSession
    schema = PAIR_SCHEMA if sectors is None else f"sector string, {PAIR_SCHEMA}"
    columns = [field.split()[0] for field in schema.split(", ")]
    kernel = _correlate_tiles(n_dates, best, columns)
    if sums:
        kernel = _sum_tiles(n_dates)
        schema = "stock_1 string, stock_2 string, " + ", ".join(f"{c} double" for c in SUM_COLUMNS)
    if n_tickers == 0:
        return spark.createDataFrame([], schema)
    block_cells = int(spark.conf.get(BLOCK_CELLS_KEY, str(DEFAULT_BLOCK_CELLS)))
    if "carry" not in series.columns:
        series = series.withColumn("carry", F.lit(None).cast("double"))
    if sectors is None:
        blocks = _plan_blocks(n_tickers, n_dates, spark.sparkContext.defaultParallelism, block_cells)
        placed = series.withColumn("sector", F.lit(None).cast("string")).withColumn("blocks", F.lit(blocks))
    else:
        per_block = _block_tickers(n_dates, block_cells)
        sizes = sectors.groupBy("sector").agg(F.ceil(F.count("*") / per_block).cast("int").alias("blocks"))
        owned = bounded_broadcast(sectors.join(sizes, "sector"))
        tiles = F.expr("sum(blocks * (blocks + 1L) div 2)")
        counts = owned.select("sector", "blocks").distinct().agg(F.sum("blocks").alias("b"), tiles.alias("t")).first()
        if not counts["b"]:
            return spark.createDataFrame([], schema)
        blocks, n_pairs = int(counts["b"]), int(counts["t"])
        placed = series.join(owned, "ticker")
    tagged = placed.select(
        "sector",
        "blocks",
        F.pmod(F.xxhash64("ticker"), "blocks").cast("int").alias("block"),
        "ticker",
        "idx",
        "value",
        "carry",
    )
    # One task per block: an explicit partition count keeps adaptive
    # coalescing from packing several (heavy) blocks into one task.
    packed = (
        tagged.repartition(blocks, "sector", "blocks", "block")
        .groupBy("sector", "blocks", "block")
        .applyInPandas(_pack_blocks(n_dates, aligned, shift), BLOCK_SCHEMA)
    )
    if sectors is None:
        packed = stored(packed, "ticker-blocks", maxRecordsPerFile=1)
        one, two = (packed.select(*[F.col(c).alias(f"{c}_{k}") for c in ("tickers", "cells")], F.col("block").alias(f"b{k}")) for k in "ij")
        return one.join(two.hint("shuffle_replicate_nl"), F.col("bi") <= F.col("bj")).mapInPandas(_joined_tiles(kernel), schema)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    routed = packed.select("*", other).select(
        "sector",
        F.least("block", "other").alias("bi"),
        F.greatest("block", "other").alias("bj"),
        "block",
        "tickers",
        "cells",
    )
    return (
        routed.repartition(n_pairs, "sector", "bi", "bj")
        .groupBy("sector", "bi", "bj")
        .applyInPandas(kernel, schema)
    )


def sized_calendar(bars: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Store ``bars``; return them with the numbered calendar and the ticker and date counts.

    One aggregation gives both counts; the date count is also the bound that
    lets the calendar be broadcast.
    """
    kept = stored(bars.select("ticker", "date", "close"), "closes")
    sizes = kept.agg(F.countDistinct("ticker").alias("t"), F.countDistinct("date").alias("d")).first()
    n_tickers, n_dates = int(sizes["t"]), int(sizes["d"])
    cal = calendar(kept)
    if n_dates <= broadcast_rows_limit(kept.sparkSession):
        cal = F.broadcast(cal)
    return kept, cal, n_tickers, n_dates


def aligned_return_series(usable: DataFrame, cal: DataFrame) -> DataFrame:
    """Per usable bar: calendar index, daily return, and whether gaps after it return 0.

    On the common calendar a ticker's close is carried over dates where it has
    no bar, so such a date returns 0 as long as the carried close is known and
    non-zero; before its first bar it has no value.  On its own bar dates the
    aligned return equals its daily return against the previous bar.
    """
    returns = daily_returns(usable)
    filled = F.col("close_filled")
    return returns.join(cal, "date").select(
        "ticker",
        "idx",
        F.col("daily_return").alias("value"),
        F.when(filled.isNotNull() & (filled != 0), 1.0).otherwise(0.0).alias("carry"),
    )


def return_correlation(usable: DataFrame, best: int | None = None) -> DataFrame:
    """Correlation of daily returns on the common calendar, every ordered pair.

    With ``best``, only pairs of different tickers that may be among a ticker's
    ``best`` highest (see :func:`pairwise_correlation`).  The closes feed the
    calendar, the sizes, the returns and the tiles, so they are written once to
    the checkpoint folder and read back by each.
    """
    bars, cal, n_tickers, n_dates = sized_calendar(usable)
    return pairwise_correlation(aligned_return_series(bars, cal), True, False, n_tickers, n_dates, best)


def price_correlation(usable: DataFrame) -> DataFrame:
    """Correlation of stored closes on the dates both tickers traded, every ordered pair."""
    bars, cal, n_tickers, n_dates = sized_calendar(usable.where(F.col("close").isNotNull()))
    series = bars.join(cal, "date").select("ticker", "idx", F.col("close").alias("value"))
    return pairwise_correlation(series, False, True, n_tickers, n_dates)


def correlation_matrix(pairs: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Long pairs to a wide matrix: one row per ``stock_1``, one column per ``stock_2``.

    The columns are ``tickers`` when given (no pass over the data to find
    them), else the distinct ``stock_2`` values in order.  Column names must differ in more
    than case, so of tickers such as ``ABC`` and ``abc`` the first keeps its name and the
    others get ``~2``, ``~3`` and so on.
    """
    if tickers is None:
        tickers = [r[0] for r in pairs.select("stock_2").distinct().orderBy("stock_2").collect()]
    tickers = list(tickers)
    rows = _packed(pairs).groupBy("stock_1").applyInArrow(_matrix_row(tickers), "stock_1 string, cells array<double>")
    cells = rows.selectExpr("stock_1", *[f"cells[{i}]" for i in range(len(tickers))])
    return cells.toDF("stock_1", *distinct_names(tickers, taken={"stock_1"}))


def _matrix_row(tickers: list[str]):
    """Lay all cells of one ``stock_1`` out in the order of ``tickers``."""

    def lay_out(key: tuple[Any, ...], packed: pa.Table) -> pa.Table:
        at = pc.index_in(pc.list_flatten(packed["stock_2"]), value_set=pa.array(tickers, pa.string()))
        known = pc.is_valid(at)
        row = np.full(len(tickers), None, dtype=object)
        row[at.filter(known).to_numpy()] = pc.list_flatten(packed["correlation"]).filter(known).to_pylist()
        return pa.table({"stock_1": pa.array([key[0].as_py()], pa.string()), "cells": pa.array([row], pa.list_(pa.float64()))})

    return lay_out


def distinct_names(names: list[str], taken: set[str]) -> list[str]:
    """``names``, with ``~2``, ``~3`` and so on after those that repeat an earlier one but for case."""
    own, used, out = {n.lower() for n in names}, set(taken), []
    for name in names:
        k, free = 2, name
        while free.lower() in used or (free != name and free.lower() in own):
            free = f"{name}~{k}"
            k += 1
        used.add(free.lower())
        out.append(free)
    return out


PACKED_SCHEMA = "stock_1 string, stock_2 array<string>, correlation array<double>"


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put neighbouring pairs with the same ``stock_1`` into one row."""
    for pairs in batches:
        if not len(pairs):
            continue
        code = pairs["stock_1"].dictionary_encode().indices.fill_null(-1).to_numpy()
        starts = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        ends = pa.array(np.append(starts, len(code)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pairs[c]) for c in ("stock_2", "correlation")]
        yield pa.RecordBatch.from_arrays([pairs["stock_1"].take(pa.array(starts)), *lists], ["stock_1", "stock_2", "correlation"])


def _packed(pairs: DataFrame) -> DataFrame:
    """Pairs with several cells a row, all of one ``stock_1`` in one partition.

    A tile returns its pairs ticker by ticker, so packing them first moves the cells
    without a key and row header for each.
    """
    cells = pairs.select("stock_1", "stock_2", "correlation")
    return cells.mapInArrow(_pack_runs, PACKED_SCHEMA).repartition("stock_1")


def correlation_rows(pairs: DataFrame) -> DataFrame:
    """The matrix with one row per ``stock_1`` and all its cells in one column, for any number of tickers."""
    cells = F.flatten(F.collect_list(F.arrays_zip("stock_2", "correlation")))
    return _packed(pairs).groupBy("stock_1").agg(cells.alias("cells"))


def correlation_long(rows: DataFrame) -> DataFrame:
    """Matrix rows (see :func:`correlation_rows`) back to long pairs, dropping empty cells."""
    cells = rows.select("stock_1", F.explode("cells").alias("_cell"))
    return cells.select("stock_1", "_cell.stock_2", "_cell.correlation").where(F.col("correlation").isNotNull())


def top_correlated_peers(pairs: DataFrame, k: int = 5) -> DataFrame:
    """Each ticker's ``k`` most correlated other tickers, ties by ticker.

    Correlations equal in exact arithmetic (say, of two tickers with the same
    series) can differ in the last bits after summation, so the ranking
    compares them rounded to 12 decimals and lets the ticker break the tie.
    """
    others = pairs.where(F.col("stock_1") != F.col("stock_2"))
    order = [F.desc(F.round("correlation", 12)), F.asc("stock_2")]
    return top_k_per_group(others, ["stock_1"], order, k)


def sheet_sectors(sectors: DataFrame) -> DataFrame:
    """Distinct (symbol key, sector) of sheet rows with a sector; repeated rows collapse."""
    keyed = sectors.where(F.col("sector").isNotNull()).select(symbol_key("symbol").alias("_key"), "sector")
    return keyed.where(F.col("_key").isNotNull()).distinct()


def sector_pair_correlation(usable: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return correlation of tickers that share a sector, once per shared sector.

    Only tickers of one sector are compared; their returns are still aligned on
    the calendar of the whole market.
    """
    return _correlate_sectors(usable, sectors)[1]


def _correlate_sectors(usable: DataFrame, sectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The (ticker, sector) rows of tickers with a sector, and the correlations within sectors."""
    bars, cal, n_tickers, n_dates = sized_calendar(usable)
    keyed = bars.select("ticker").distinct().withColumn("_key", ticker_key("ticker"))
    owned = keyed.join(sheet_sectors(sectors), "_key").select("ticker", "sector")
    series = aligned_return_series(bars, cal)
    return owned, pairwise_correlation(series, True, False, n_tickers, n_dates, sectors=owned)


def sector_correlation_clusters(usable: DataFrame, sectors: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each sector's tickers in clusters whose members all correlate at ``threshold`` or more."""
    owned, pairs = _correlate_sectors(usable, sectors)
    return correlation_clusters(owned, pairs, threshold)


def sector_avg_correlation(sector_pairs: DataFrame) -> DataFrame:
    """Mean correlation over distinct ticker pairs (stock_1 < stock_2) in each sector."""
    distinct_pairs = sector_pairs.where(F.col("stock_1") < F.col("stock_2"))
    return distinct_pairs.groupBy("sector").agg(
        F.avg("correlation").alias("avg_correlation"), F.count(F.lit(1)).alias("pairs")
    )
