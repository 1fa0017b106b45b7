"""The warehouse's layers over one folder of source extracts, built lazily.

A :class:`Warehouse` wires the operators together: source reads, row tagging,
outlier fences, cleaned tables, the sales-line join, dimensions and fact.
Each layer is a lazy DataFrame built at most once per instance; only the
outlier fences (a handful of numbers per screened column) are computed
eagerly, because they become literals in the outlier test.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import cleaning, constraints, star, validation
from starloom.session import new_run_folder
from starloom.sources import staging
from starloom.sources.tables import read_sources, with_absent_columns
from starloom.specs import ORDER_HEADER, ORDER_LINE, PRODUCT, SOURCE_BY_NAME, SOURCES


LOOKUP_ROWS = 1_000_000  # keys that every executor can hold at once, in some 100 MB


def as_lookup(keys: DataFrame) -> DataFrame:
    """A stored table of keys that goes to the rows it is joined with, unless it is too large for that.

    Left to the session's broadcast threshold, a few hundred thousand keys would have wide rows by
    the hundred million shuffled to meet them.
    """
    return F.broadcast(keys) if keys.count() <= LOOKUP_ROWS else keys


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str | None = None, run_time=None,
                 calendar: tuple[str, str] = star.DEFAULT_CALENDAR,
                 sources: dict[str, DataFrame] | None = None, exact_fences: bool = True,
                 flagged: dict[str, DataFrame] | None = None, fences: dict | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.run_time = run_time
        self.calendar = calendar
        self.exact_fences = exact_fences
        self._given = sources
        self._repeated: dict[str, DataFrame] = {}
        if flagged is not None:
            # Rows already tagged and flagged (e.g. read back from staging).
            self.__dict__["tagged"] = flagged
            self.__dict__["flagged"] = flagged
        if fences is not None:
            self.__dict__["fences"] = fences

    # -- sources and validation -------------------------------------------
    @cached_property
    def sources(self) -> dict[str, DataFrame]:
        if self._given is not None:
            return self._given
        return read_sources(self.spark, self.source_dir, self.run_time)

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Write a small table of keys, and go on from the written copy, whose size is known."""
        return as_lookup(staging.stage(self.spark, df, new_run_folder(self.spark, label)))

    def store_repeated(self, names) -> None:
        """Find and store the repeated keys of tables, so that joins with them are planned by their size."""
        wanted = [SOURCE_BY_NAME[n] for n in names if n not in self._repeated
                  and set(SOURCE_BY_NAME[n].keys) <= set(self.sources[n].columns)]
        if wanted:
            folder = new_run_folder(self.spark, "repeated-keys")
            stored = staging.stage_all(self.spark, {
                s.name: (validation.repeated_keys(self.sources[s.name], s.keys), os.path.join(folder, s.name))
                for s in wanted})
            self._repeated |= {name: as_lookup(keys) for name, keys in stored.items()}

    @cached_property
    def tagged(self) -> dict[str, DataFrame]:
        self.store_repeated([s.name for s in SOURCES])
        return {s.name: validation.tag_rows(self.sources[s.name], s.keys, repeated=self._repeated.get(s.name))
                for s in SOURCES}

    def kept(self, name: str) -> DataFrame:
        """First rows of each key, with nulls for columns that are not stored."""
        spec = SOURCE_BY_NAME[name]
        if "tagged" in self.__dict__:
            return with_absent_columns(validation.kept_rows(self.tagged[name]), spec)
        rows = with_absent_columns(self.sources[name], spec)
        if name in (ORDER_HEADER.name, ORDER_LINE.name):
            # Order tables are far larger than the others: their rows stay where they are read.
            self.store_repeated((ORDER_HEADER.name, ORDER_LINE.name))
            if name in self._repeated:
                return validation.without_later_rows(rows, spec.keys, self._repeated[name])
        return cleaning.keep_first(rows, spec.keys)

    @cached_property
    def fences(self) -> dict:
        kept = {n: self.kept(n) for n in (PRODUCT.name, ORDER_LINE.name)}
        return validation.fences(kept, (PRODUCT, ORDER_LINE), exact=self.exact_fences)

    @cached_property
    def product_fences(self) -> dict:
        if "fences" in self.__dict__:
            return self.fences
        return validation.fences({PRODUCT.name: self.kept(PRODUCT.name)}, (PRODUCT,),
                                 exact=self.exact_fences)

    @cached_property
    def flagged(self) -> dict[str, DataFrame]:
        return {s.name: validation.flag_outliers(self.tagged[s.name], s, self.fences)
                for s in SOURCES}

    @cached_property
    def validation_report(self) -> DataFrame:
        return validation.validate_all(self.flagged)

    # -- cleaned layer ------------------------------------------------------
    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_product(self.kept(PRODUCT.name), self.run_time, deduplicated=True)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customer(self.kept("customer_account"), self.run_time,
                                       deduplicated=True)

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.sales_lines(self.kept("order_header"), self.kept("order_line"),
                                    self.run_time, deduplicated=True)

    # -- star schema --------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_product(self) -> DataFrame:
        kept = self.kept(PRODUCT.name)
        if "_is_outlier" not in kept.columns:
            flag = validation.outlier_flag(PRODUCT.name, PRODUCT.outlier_columns, self.product_fences)
            kept = kept.withColumn("_is_outlier", flag)
        products = cleaning.clean_product(kept, self.run_time, deduplicated=True)
        return star.dim_product(products)

    @cached_property
    def dim_product_keys(self) -> DataFrame:
        """The product dimension without its outlier flag.

        Keys are numbered exactly as in :attr:`dim_product`; joins that only
        need keys and attributes use this and skip computing outlier fences.
        """
        products = cleaning.clean_product(self.kept(PRODUCT.name), self.run_time, deduplicated=True)
        return star.dim_product(products.drop("_is_outlier")).drop("is_outlier")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.customers)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_sales(self.lines, self.dim_product_keys, self.dim_customer)

    @cached_property
    def star_by_id(self) -> dict[str, DataFrame]:
        """The star schema with ids as keys, for analyses that show no surrogate keys.

        Nothing is numbered, so every source is read once.
        """
        products = star.dim_product(self.products.drop("_is_outlier"), numbered=False).drop("is_outlier")
        customers = star.dim_customer(self.customers, numbered=False)
        return {"fact_sales": star.keyed_lines(self.lines, products, customers), "dim_product": products,
                "dim_customer": customers, "dim_date": self.dim_date}


def normalised_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The normalised model's four tables, typed, after the foreign-key filter; parents come first."""
    headers, details = constraints.fk_filter(wh, include_all_columns=True)
    return {"product": wh.products, "customer": wh.customers,
            "header": cleaning.clean_header(headers, deduplicated=True),
            "detail": cleaning.clean_line(details, deduplicated=True)}


def stamp(df: DataFrame, run_time) -> DataFrame:
    return df.withColumn("_transformed_at", F.lit(run_time).cast("timestamp"))
