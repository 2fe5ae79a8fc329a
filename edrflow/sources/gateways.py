"""Gateway configuration: XML documents to flat (gateway, address) rows.

A configuration document is ``<config region=".." revision="..">`` holding
``<ggsn name="..">`` elements, each with ``<rule>`` elements holding
``<condition>`` elements. A condition names one address either as attribute
(``<condition value="10.20.1.1"/>``) or as child (``<condition><value>..``).
The schema below is explicit, so both forms land in their own field and
nothing depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrflow.sources.catalog import external_table

# One <condition>: its value attribute and its <value> child.
CONDITION_TYPE = "struct<_value: string, value: string>"

# One <ggsn> element, as a row of its own.
GGSN_SCHEMA = f"_name string, rule array<struct<condition: array<{CONDITION_TYPE}>>>"

# A whole <config> document.
CONFIG_SCHEMA = (
    "_region string, _revision string, "
    f"ggsn array<struct<_name: string, rule: array<struct<condition: array<{CONDITION_TYPE}>>>>>"
)

# Values are taken verbatim: no trimming, and element text goes to its own tag.
XML_OPTIONS = {"valueTag": "_text", "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def parse_config_documents(config: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Parse each document of a (config_file, modified_at, xml) table.

    Adds ``region`` and ``revision`` from the root element and ``ggsn``, the
    array of gateway elements; the XML text itself is dropped."""
    doc = F.from_xml(F.col(xml_col), CONFIG_SCHEMA, XML_OPTIONS)
    return config.withColumn("_doc", doc).select(
        *[c for c in config.columns if c != xml_col],
        F.col("_doc._region").alias("region"),
        F.col("_doc._revision").alias("revision"),
        F.col("_doc.ggsn").alias("ggsn"),
    ).drop("_doc")


def explode_conditions(ggsn: DataFrame, name_col: str = "_name", rule_col: str = "rule") -> DataFrame:
    """One row per <condition> of every <rule> of each gateway row.

    Gateways without rules and rules without conditions give no row; the
    address is the value attribute, or else the <value> child text."""
    keep = [c for c in ggsn.columns if c not in (name_col, rule_col)]
    return (
        ggsn.select(*keep, F.col(name_col).alias("ggsn_name"), F.explode(rule_col).alias("_rule"))
        .select(*keep, "ggsn_name", F.explode("_rule.condition").alias("_cond"))
        .select(
            *keep,
            "ggsn_name",
            F.coalesce(F.col("_cond._value"), F.col("_cond.value")).alias("ggsn_ip"),
        )
    )


def gateway_elements(config: DataFrame) -> DataFrame:
    """One row per <ggsn> element of every document, with its document's columns."""
    parsed = parse_config_documents(config)
    keep = [c for c in parsed.columns if c != "ggsn"]
    return parsed.select(*keep, F.explode("ggsn").alias("_g")).select(
        *keep, F.col("_g._name").alias("_name"), F.col("_g.rule").alias("rule")
    )


def gateway_listings(config: DataFrame) -> DataFrame:
    """Every configured (gateway, address) listing with the document it comes from:
    config_file, modified_at, region, revision, ggsn_name, ggsn_ip. Repeats are kept."""
    return explode_conditions(gateway_elements(config))


def gateway_lookup(config: DataFrame) -> DataFrame:
    """The flat lookup of every document, older revisions included: (ggsn_name, ggsn_ip)."""
    return gateway_listings(config).select("ggsn_name", "ggsn_ip")


def load_gateway_config(spark: SparkSession, path: str) -> DataFrame:
    """The table of configuration documents: config_file, modified_at, xml."""
    return spark.read.parquet(path)


def xml_scan(spark: SparkSession, path: str, row_tag: str = "ggsn") -> DataFrame:
    """Read XML files directly, one row per ``row_tag`` element (the gateway)."""
    return spark.read.options(rowTag=row_tag, **XML_OPTIONS).schema(GGSN_SCHEMA).xml(path)


def gateway_lookup_from_files(spark: SparkSession, path: str) -> DataFrame:
    """The flat (ggsn_name, ggsn_ip) lookup read straight from XML files."""
    return explode_conditions(xml_scan(spark, path)).select("ggsn_name", "ggsn_ip")


def register_gateway_files(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Register the XML files in ``folder`` as table ``name`` unless it exists, and return the table.

    One row per gateway element: ``ggsn_name`` and ``ggsn_ip``, the list of its addresses in
    document order, repeats kept, empty without any. The table reads the files where they
    lie: nothing is copied, new files show up in it, and dropping it leaves them alone. It is
    a view named ``name`` over the raw elements in table ``<name>_elements``."""
    elements = f"{name}_elements"
    external_table(spark, elements, GGSN_SCHEMA, folder, "xml", {"rowTag": "ggsn", **XML_OPTIONS})
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {GATEWAY_VIEW_SQL.format(elements=elements)}")
    return spark.table(name)


# A gateway's addresses over its raw element: the value attribute, or else the <value> child.
GATEWAY_VIEW_SQL = """SELECT _name AS ggsn_name,
  transform(flatten(transform(coalesce(rule, array()), r -> coalesce(r.condition, array()))),
            c -> named_struct('value', coalesce(c._value, c.value))) AS ggsn_ip
FROM {elements}"""
