import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.builders import RegistryBuilder, build_extreme_registry, build_messy_registry
from tests.compare import get_physical_plan
from unitbook.operators.skew import HEAVY_KEY_ROWS
from unitbook.storage.files import Folder
from unitbook.storage.scratch import CHECKPOINT_DIR


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a realistic registry of 2,000 investors."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Path to a realistic registry of 20,000 investors, enough to evaluate models and estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Path to a small registry with many nulls, ties, orphaned rows and hot keys."""
    return build_messy_registry(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    """Path to a messy registry that also contains boundary values for its column types."""
    return build_extreme_registry(seed=1).write(tmp_path_factory.mktemp("extreme"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a registry with a calendar, fund and manager, but no investors or transactions."""
    return RegistryBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def book() -> RegistryBuilder:
    return RegistryBuilder()


@pytest.fixture
def run(spark, book, tmp_path_factory) -> Callable:
    """Return a function that runs a predefined query on the current contents of ``book``."""
    return lambda query, **options: query(
        spark, book.write(tmp_path_factory.mktemp("book")), **options
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole groups", "split groups"])
def any_group_size(request, configure) -> None:
    """Run a test twice, once with a skew threshold that splits all but the smallest groups."""
    if request.param == "split groups":
        configure(HEAVY_KEY_ROWS, 20)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write in a test, including intermediate tables."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def dying_after(monkeypatch) -> Callable:
    """Return a context manager that simulates a crash after a given number of renames.

    All later renames fail, including rollbacks. The block must raise the injected error.
    """
    original_move_to = Folder.move_to

    @contextmanager
    def fail_after(renames: int) -> Iterator[None]:
        call_counter = count()

        def move_or_fail(folder: Folder, target: Folder) -> None:
            if next(call_counter) >= renames:
                raise OSError("stopped for the test")
            original_move_to(folder, target)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="stopped for the test"
        ):
            patch.setattr(Folder, "move_to", move_or_fail)
            yield

    return fail_after
