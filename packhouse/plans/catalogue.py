"""The manually maintained catalogue of product options and the stock-keeping units (SKUs) in each."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.functions.numbers import parse_number, sku_quantity, total
from packhouse.functions.text import is_blank
from packhouse.operators.cells import clean_cells
from packhouse.operators.joins import lookup_small
from packhouse.operators.picks import deduplicate_sheet
from packhouse.sources.tables import read_table


@dataclass(frozen=True)
class Catalogue:
    """Reads the three catalogue sheets in a data directory and joins them to order lines.

    Sheet keys are not unique, so each lookup is reduced to one row per join key first; otherwise a duplicate row
    would double a parcel. The lookups are broadcast as long as the sheets' files are small enough.
    """

    spark: SparkSession
    data_dir: str

    @cached_property
    def options(self) -> DataFrame:
        """The cleaned product options."""
        sheet = read_table(self.spark, self.data_dir, "product_options")
        return clean_cells(
            sheet, ["option_key", "option_id", "product_id", "option_discount"]
        )

    @cached_property
    def option_skus(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "option_skus")

    @cached_property
    def skus(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "skus")

    def with_option(self, lines: DataFrame, how: str = "left") -> DataFrame:
        """Add option_key and option_discount by option_id, defaulting to '' and 0 for an unknown option."""
        options = deduplicate_sheet(
            self.options, ["option_id"], "option_key", "option_discount"
        )
        joined = lookup_small(lines, options, "option_id", how=how).fillna(
            "", ["option_key", "option_discount"]
        )
        return joined.withColumn("option_discount", parse_number("option_discount"))

    def with_product_discount(self, lines: DataFrame) -> DataFrame:
        """Add product_discount from the last option entered for the line's product_id, or 0 if there is none."""
        last_discount = F.max_by("option_discount", "sheet_row").alias(
            "product_discount"
        )
        discounts = self.options.groupBy("product_id").agg(last_discount)
        joined = lookup_small(lines, discounts, "product_id").fillna(
            "", ["product_discount"]
        )
        return joined.withColumn("product_discount", parse_number("product_discount"))

    def with_sku_name(self, df: DataFrame) -> DataFrame:
        """Add sku_name by sku_key, or null if there is no match."""
        return lookup_small(
            df, deduplicate_sheet(self.skus, ["sku_key"], "sku_name"), "sku_key"
        )

    def expand_to_skus(self, lines: DataFrame) -> DataFrame:
        """Return one row per line and sku_key in its option, with sku_units and sku_qty. Drop lines without SKUs."""
        components = (
            self.option_skus.filter(F.col("sku_key").isNotNull())
            .groupBy("option_key", "sku_key")
            .agg(total("sku_units").alias("sku_units"))
        )
        return lookup_small(lines, components, "option_key", how="inner").withColumn(
            "sku_qty", sku_quantity()
        )

    def with_contents(self, lines: DataFrame) -> DataFrame:
        """Add contents: the (sku_name, sku_units) entries to pack for the line's option, or null if no SKU is named."""
        contents = (
            self.with_sku_name(self.option_skus)
            .filter(~is_blank("sku_name"))
            .groupBy("option_key")
            .agg(
                F.sort_array(F.collect_list(F.struct("sku_name", "sku_units"))).alias(
                    "contents"
                )
            )
        )
        return lookup_small(lines, contents, "option_key")
