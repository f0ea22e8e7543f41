"""Shared inputs of the jobs: typed landed tables and the staged layers built on them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import session
from ledgerlens.operators import staging, warehouse
from ledgerlens.sources import read_table
from ledgerlens.sources.registry import token_registry
from ledgerlens.sources.storage import remove_scratch
from ledgerlens.sources.versions import read_current

AS_OF = "2025-05-01 00:00:00"


class Inputs:
    """Lazily built DataFrames over the tables in one folder.

    Nothing is read or computed until a job uses it; Catalyst sees the whole
    plan, so filters and column pruning reach the Parquet scans.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = session.configure(spark)
        self.base_dir = base_dir
        self._scratch: list[str] = []

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def raw_swaps(self) -> DataFrame:
        return self.table("raw_swaps")

    @cached_property
    def raw_transfers(self) -> DataFrame:
        return self.table("raw_transfers")

    @cached_property
    def staged_swaps(self) -> DataFrame:
        return staging.stage_swaps(self.raw_swaps)

    @cached_property
    def staged_transfers(self) -> DataFrame:
        return staging.stage_transfers(self.raw_transfers)

    @cached_property
    def fact_swaps(self) -> DataFrame:
        return warehouse.fact_swaps(self.staged_swaps)

    @cached_property
    def fact_transfers(self) -> DataFrame:
        return warehouse.fact_transfers(self.staged_transfers)

    @cached_property
    def registry(self) -> DataFrame:
        return token_registry(self.table("known_tokens"))

    @cached_property
    def dim_wallets(self) -> DataFrame:
        return warehouse.dim_wallets(
            warehouse.wallet_activity(self.staged_swaps, self.staged_transfers)
        )

    @cached_property
    def dim_tokens(self) -> DataFrame:
        touches = warehouse.token_touches(self.staged_swaps, self.staged_transfers)
        return warehouse.dim_tokens(self.registry, touches)

    def share_facts(self, *columns: str) -> "Inputs":
        """Build the swap facts once for a job that reads them several times.

        Give all `columns` that the job reads, so that no others are cleaned,
        shuffled and written; without any, the facts are built whole.

        Branches of one plan that read the facts with different columns do
        not share their exchanges, so each would scan and deduplicate the raw
        swaps again. Instead the facts are written once as Parquet to a run
        folder on shared storage and read back: each later use scans only the
        columns it needs, and a lost executor does not send the job back to
        the raw scan.
        """
        if not self.__dict__.get("_facts_shared"):
            facts = self.fact_swaps.select(*columns) if columns else self.fact_swaps
            self.__dict__["fact_swaps"] = self.written(facts, "shared_fact_swaps")
            self.__dict__["_facts_shared"] = True
        return self

    def use_facts(self, facts: DataFrame) -> None:
        """Read the swap facts from a table that is already stored."""
        self.__dict__.update(fact_swaps=facts, _facts_shared=True)

    def share_staged(self) -> "Inputs":
        """Stage the raw swaps and transfers once for a job that builds several layers on them.

        Facts, dimensions and the checks on them each read the staged rows
        with their own columns, so without this each would deduplicate the
        raw tables again. Call it before anything derived is used.
        """
        if not self.__dict__.get("_staged_shared"):
            self.__dict__["staged_swaps"] = self.written(self.staged_swaps, "shared_staged_swaps")
            self.__dict__["staged_transfers"] = self.written(self.staged_transfers, "shared_staged_transfers")
            self.__dict__["_staged_shared"] = True
        return self

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """`df` written once as Parquet to a run folder on shared storage and read back.

        For an intermediate that several branches of one job read: they scan
        the stored columns instead of recomputing it from the landed tables.
        """
        path = self.run_folder(name)
        df.write.parquet(path)
        self._scratch.append(path)
        return self.spark.read.parquet(path)

    def release(self) -> None:
        """Delete the intermediates this run wrote with `written`.

        For jobs whose result is a table they have already written and read
        back: nothing they return depends on the intermediates any more. The
        shared layers are forgotten too, so a later use rebuilds them.
        """
        for path in self._scratch:
            remove_scratch(self.spark, path)
        self._scratch = []
        for name in ("staged_swaps", "staged_transfers", "fact_swaps", "fact_transfers",
                     "dim_wallets", "dim_tokens", "_facts_shared", "_staged_shared"):
            self.__dict__.pop(name, None)

    def target(self, name: str, store: str | None = None) -> str:
        """Where table `name` lives: in the lasting folder `store`, or in a fresh one."""
        return f"{store.rstrip('/')}/{name}" if store else self.run_folder(name)

    def published(self, name: str, store: str | None) -> DataFrame | None:
        """The current table `name` of `store`; None without a store or such a table."""
        return read_current(self.spark, self.target(name, store)) if store else None

    def run_folder(self, job: str) -> str:
        return session.run_folder(self.spark, job)
