"""Records that other services return: bibliographic records and protein-domain scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_FIELDS = ["title", "authors", "citation", "abstract", "doi", "publication_date",
                 "electronic_publication_date", "entrez_date"]
DOMAIN_SCAN = ("struct<interproscan_version:string,domains_by_id:map<string,"
               "array<struct<dbname:string,id:string,name:string,start:int,end:int>>>>")


def enrich_publications(pub: DataFrame, prop: DataFrame, term: DataFrame, records: DataFrame) -> DataFrame:
    """``PMID:`` publications with the bibliographic fields that they lack, from the latest record that has each.

    A title or property that the warehouse already has stays.  Returns
    ``pub_id``, ``uniquename``, the fields, and ``filled``, the names of those
    that a record supplied.
    """
    latest = records.groupBy("pmid").agg(*[
        F.max_by(field, F.when(F.trim(field) != "", F.col("record_id"))).alias(f"new_{field}") for field in RECORD_FIELDS])
    types = term.filter(F.col("name").isin([f"pubmed_{field}" for field in RECORD_FIELDS])).select(
        F.col("cvterm_id").alias("type_id"), F.expr("substring(name, 8)").alias("field"))
    held = (prop.filter((F.col("owner") == "publication") & (F.trim("value") != "")).join(types, "type_id")
            .groupBy(F.col("owner_id").alias("pub_id")).agg(*[
                F.min(F.when(F.col("field") == field, F.col("value"))).alias(f"old_{field}") for field in RECORD_FIELDS]))
    rows = (pub.filter(F.col("uniquename").startswith("PMID:"))
            .withColumn("pmid", F.expr("substring(uniquename, 6)")).join(held, "pub_id", "left").join(latest, "pmid", "left")
            .withColumn("old_title", F.coalesce(F.when(F.trim("title") != "", F.col("title")), "old_title")))
    filled = F.array_compact(F.array(*[
        F.when(F.col(f"old_{field}").isNull() & F.col(f"new_{field}").isNotNull(), F.lit(field)) for field in RECORD_FIELDS]))
    return rows.select("pub_id", "uniquename", *[F.coalesce(f"old_{field}", f"new_{field}").alias(field)
                                                 for field in RECORD_FIELDS], filled.alias("filled"))


def read_protein_domains(protein_domain: DataFrame) -> DataFrame:
    """One row per distinct domain hit of each protein, from the latest scan that covers the protein.

    A protein whose latest scan found nothing has no row.
    """
    scans = protein_domain.select("result_no", F.from_json("text", DOMAIN_SCAN).alias("scan")).select(
        "result_no", F.col("scan.interproscan_version").alias("scan_version"),
        F.explode("scan.domains_by_id").alias("protein_id", "hits"))
    latest = scans.groupBy("protein_id").agg(F.max_by(F.struct("scan_version", "hits"), "result_no").alias("s"))
    return latest.select("protein_id", "s.scan_version", F.explode(F.array_distinct("s.hits")).alias("hit")).select(
        "protein_id", F.col("hit.dbname").alias("database"), F.col("hit.id").alias("domain_id"),
        F.col("hit.name").alias("name"), F.col("hit.start").alias("start"), F.col("hit.end").alias("end"), "scan_version")
