"""Incrementally maintain towers-per-tile counts from the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mastgrid.functions.radio import BROADBAND
from mastgrid.operators.containment import PreparedShapes
from mastgrid.operators.feeds import (
    UPDATES_SCHEMA,
    is_upsert,
    last_updates,
    valid_updates,
)
from mastgrid.operators.tiles import shaped
from mastgrid.operators.towers import (
    count_towers_by_site,
    label_count_conditions,
    located_towers,
)
from mastgrid.schemas import CELL_COLS, POSITION_COLS
from mastgrid.scratch import materialize, materialize_as_parquet, new_scratch_path
from mastgrid.sources.tables import read_tables
from mastgrid.sources.versioned import VersionedTable

COUNT_COLUMNS = ["towers_all", "towers_lte", "towers_5g"]


class TileCounts:
    """Persisted counts per tile, plus the latest update of every cell changed since the initial build.

    A cell's first update replaces all of its rows in ``towers``. Each batch subtracts the changed cells
    at their old positions and adds them at their new ones, so only those positions are joined to
    tiles, and replayed or superseded updates have no effect.
    """

    def __init__(
        self, base_dir: str, tiles: DataFrame, towers: DataFrame | None = None
    ):
        spark = tiles.sparkSession
        schema = ", ".join(f"{name} bigint" for name in ("tile_id", *COUNT_COLUMNS))
        self.counts = VersionedTable(spark, f"{base_dir}/counts", schema, _sum_per_tile)
        self.cells = VersionedTable(
            spark,
            f"{base_dir}/changed_cells",
            UPDATES_SCHEMA,
            last_updates,
            cluster_by=CELL_COLS,
        )
        self._shapes = PreparedShapes(shaped(tiles).select("tile_id", "geom"))
        self._towers = towers

    def build(self) -> None:
        """Count the towers in every tile that has a geometry, unless counts are already stored."""
        if self.counts.version == 0 and self._towers is not None:
            sites = count_towers_by_site(
                located_towers(self._towers), label_count_conditions(*BROADBAND)
            )
            self.counts.replace(
                self._shapes.aggregate(sites, _sums()).drop("geom").fillna(0)
            )

    def apply(self, feed: DataFrame) -> DataFrame:
        """Merge a batch of the change feed and return the count deltas for each affected tile."""
        # Commit the counts first, using the version of the cells they were computed from as the batch ID.
        # If the run fails before the cells are also committed, the next batch replaces that commit.
        cells_version = self.cells.version
        updates = materialize(last_updates(valid_updates(feed)))
        # Writing the deltas to Parquet gives Spark their size, so it can broadcast small batches and avoid a shuffle.
        site_deltas = materialize_as_parquet(self._site_changes(updates))
        tile_deltas = materialize(
            self._shapes.aggregate(site_deltas, _sums(), how="inner").drop("geom")
        )
        self.counts.merge(tile_deltas, batch=cells_version)
        self.cells.merge(updates)
        return tile_deltas

    def _site_changes(self, updates: DataFrame) -> DataFrame:
        def with_sign(df: DataFrame, sign: int) -> DataFrame:
            return df.select(*POSITION_COLS, "radio", lit(sign).alias("sign"))

        before = self.cells.read_matching(updates)
        after = last_updates(before.unionByName(updates))
        deltas = with_sign(after.where(is_upsert()), 1).union(
            with_sign(before.where(is_upsert()), -1)
        )
        if self._towers is not None:
            first_updates = updates.join(before, CELL_COLS, "left_anti")
            deltas = deltas.union(
                with_sign(self._towers.join(first_updates, CELL_COLS, "left_semi"), -1)
            )
        conditions = label_count_conditions(*BROADBAND)
        net_counts = (
            F.sum(col("sign") * condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        )
        return located_towers(deltas).groupBy(*POSITION_COLS).agg(*net_counts)


def tile_counts_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a dataset's change feed to its stored counts and return the tiles whose tower count changed."""
    tiles, towers, feed = read_tables(
        spark, data_dir, "speed_tiles", "towers", "tower_feed"
    )
    tile_counts = TileCounts(
        f"{output_dir or new_scratch_path(spark, 'counts')}/analysis/tile_counts",
        tiles,
        towers,
    )
    tile_counts.build()
    deltas = (
        tile_counts.apply(feed)
        .selectExpr("tile_id", "towers_all AS change")
        .where("change != 0")
    )
    return deltas.join(tile_counts.counts.read(), "tile_id").selectExpr(
        "tile_id", "towers_all - change AS towers_before", "towers_all AS towers_after"
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def _sum_per_tile(counts: DataFrame) -> DataFrame:
    return counts.groupBy("tile_id").agg(*_sums())
