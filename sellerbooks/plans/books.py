"""The warehouse tables of one input folder, derived on demand from the landed inputs.

:class:`Books` reads the landed tables under a folder and builds the derived
tables (ledger, cost versions, SKU table, inventory, ...) as lazy DataFrames,
each once per instance, so a report that needs several of them shares one
logical plan and Spark reuses common exchanges.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.functions.timecols import local_time
from sellerbooks.operators import catalog as cat
from sellerbooks.operators import costs as cst
from sellerbooks.operators import expenses as exp
from sellerbooks.operators import settlement as stl
from sellerbooks.sources.landed import Landed

#: Cost lines whose versions Spark broadcasts by its default limit.
BROADCAST_COSTS = 150_000


class Books:
    """Derived warehouse tables for the landed inputs under ``root``.

    ``zone`` is the seller's local time zone; it decides each event's day and
    month.
    """

    def __init__(self, spark: SparkSession, root: str, zone: str = "UTC"):
        self.spark = spark
        self.root = root
        self.zone = zone
        self.landed = Landed(spark, root)

    def __getitem__(self, name: str) -> DataFrame:
        return self.landed[name]

    # -------------------------------------------------------- settlement
    @cached_property
    def ledger(self) -> DataFrame:
        return stl.settlement_ledger(self["event_groups"], self["settlement_events"],
                                     self["adjustment_events"], self.zone)

    @cached_property
    def ledger_lines(self) -> DataFrame:
        return stl.ledger_lines(self["event_groups"], self["settlement_events"], self["adjustment_events"])

    @cached_property
    def groups(self) -> DataFrame:
        return stl.settlement_groups_current(self["event_groups"], self.zone)

    @cached_property
    def expense_events(self) -> DataFrame:
        return stl.settlement_expense_events(self["event_groups"], self["adjustment_events"],
                                             self["fee_events"], self["ads_payments"], self.zone)

    @cached_property
    def sku_orders(self) -> DataFrame:
        from sellerbooks.plans.profit import sku_orders_view
        return sku_orders_view(self.ledger)

    # -------------------------------------------------------- catalog and costs
    @cached_property
    def catalog(self) -> DataFrame:
        return cat.sku_catalog(self["catalog_lines"])

    @cached_property
    def costs(self) -> DataFrame:
        versions = cst.sku_cost_versions(self["cost_lines"], self.catalog)
        # Too many to broadcast, they go into hash tables, so that joins need not sort all ledger lines by SKU.
        return versions.hint("shuffle_hash") if self["cost_lines"].count() > BROADCAST_COSTS else versions

    @cached_property
    def expenses(self) -> DataFrame:
        return exp.expense_load(self["expense_entries"])

    # -------------------------------------------------------- inventory and inbound
    @cached_property
    def inventory(self) -> DataFrame:
        from sellerbooks.operators.inventory import inventory_load
        return inventory_load(self["supply_reports"], self.zone)

    @cached_property
    def inbound_shipments(self) -> DataFrame:
        from sellerbooks.operators.inbound import inbound_shipments
        return inbound_shipments(self["inbound_feed"])

    @cached_property
    def inbound_items(self) -> DataFrame:
        from sellerbooks.operators.inbound import inbound_items
        return inbound_items(self["inbound_feed"])

    @cached_property
    def skus(self) -> DataFrame:
        """Catalog SKUs plus placeholders for SKUs the feeds mention."""
        mentioned = (self.ledger.select("sku")
                     .unionByName(self.inventory.select("sku"))
                     .unionByName(self.inbound_items.select("sku")))
        return cat.ensure_skus(self.catalog, mentioned)

    # -------------------------------------------------------- defaults from the data
    def settled_as_of(self) -> datetime:
        """Local time of the newest settlement header pull: "now" for settlement reports."""
        row = self["event_groups"].agg(F.max(local_time("pulled_at", self.zone)).alias("t")).first()
        return row["t"]

    def busiest_sku(self) -> str | None:
        """The SKU with the most order and refund lines (ties: smallest SKU)."""
        row = (self.sku_orders.groupBy("sku").count()
               .orderBy(F.desc("count"), F.asc("sku")).select("sku").first())
        return row["sku"] if row else None
