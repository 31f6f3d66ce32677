"""Named DataFrames that are built lazily and memoized."""

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import cached_property, wraps
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from brewledger.session import Item, Result, concurrently, in_turn, release_shuffles
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.folders import Folder
from brewledger.sources.raw import RAW_SCHEMAS, get_table_path
from brewledger.sources.scratch import checkpoint_df, stored_compactly

# Total raw Parquet size above which one mart keeps many cores busy and all marts' shuffle files take gigabytes.
LARGE_INPUT_BYTES = 256 << 20


class Models:
    """Base class for models built from one directory of raw tables. Each instance re-reads the tables.

    Args:
        keep: Names of large models to materialize on first use, because the job reads them several times.
        given: DataFrames that override models by name, such as marts that are already published.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        keep: Collection[str] = (),
        given: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.keep = frozenset(keep)
        self._built: dict[str, DataFrame] = {}
        self._given: set[str] = set()
        self._locks: dict[str, RLock] = {}
        self._require_models(self.keep)
        self.use(given or {})

    def use(self, overrides: Mapping[str, DataFrame]) -> None:
        """Override the named models with the given DataFrames for all subsequent lookups."""
        self._require_models(overrides)
        self._built.update(overrides)
        self._given.update(overrides)

    def together(self, *names: str) -> list[DataFrame]:
        """Return the named models, running any Spark jobs they require concurrently."""
        return concurrently(self.spark, lambda name: getattr(self, name), names)

    def each(
        self, build: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Run builds that write full tables: concurrently on small inputs, sequentially on large ones."""
        return (in_turn if self._is_large else concurrently)(self.spark, build, items)

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named large models, using `each` to schedule their materialization."""
        return self.each(lambda name: getattr(self, name), names)

    @cached_property
    def _is_large(self) -> bool:
        table_dirs = (
            Folder(self.spark, get_table_path(self.data_dir, table))
            for table in RAW_SCHEMAS
        )
        return (
            sum(table_dir.size() for table_dir in table_dirs if table_dir.exists())
            > LARGE_INPUT_BYTES
        )

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, RLock()):
            if name not in self._built:
                self._built[name] = (
                    self._write_down(name, build()) if name in self.keep else build()
                )
                if name in self.keep and self._is_large:
                    release_shuffles(self.spark)
            return self._built[name]

    def _write_down(self, name: str, rows: DataFrame) -> DataFrame:
        return stored_compactly(rows)

    def _require_models(self, names: Collection[str]) -> None:
        if unknown := [
            name
            for name in names
            if not isinstance(getattr(type(self), name, None), property)
        ]:
            raise ValueError(f"{type(self).__name__} has no models called {unknown}")


def model(build: Callable[..., DataFrame]) -> property:
    """Declare a lazy model, which Spark optimizes as part of each downstream query plan."""
    return property(
        wraps(build)(lambda models: models._once(build.__name__, lambda: build(models)))
    )


def computed(build: Callable[..., DataFrame]) -> property:
    """Declare an aggregate that is checkpointed on first use, because it is much smaller than its inputs."""
    return model(wraps(build)(lambda models: checkpoint_df(build(models))))


def written(build: Callable[..., DataFrame]) -> property:
    """Declare a large model that is materialized on first use, because it is always read several times."""
    return model(wraps(build)(lambda models: stored_compactly(build(models))))
