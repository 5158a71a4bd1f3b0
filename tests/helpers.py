"""Small invented warehouses for hand-worked tests."""

from pyspark.sql import functions as F

from genoweave.sources.tables import TABLE_COLUMNS, Warehouse


def table(spark, name, rows):
    schema = ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS[name])
    return spark.createDataFrame(rows, schema)


# Type and vocabulary terms used by the invented warehouses (id, vocabulary, name).
TYPE_TERMS = [
    (1, "sequence", "gene"), (2, "sequence", "mRNA"), (3, "sequence", "pseudogenic_transcript"),
    (4, "sequence", "allele"), (5, "sequence", "genotype"), (6, "sequence", "genotype_interaction"),
    (10, "relationship", "part_of"), (11, "relationship", "instance_of"), (12, "relationship", "is_a"),
    (13, "relationship", "interacts_genetically"), (14, "relationship", "interaction_genotype_a"),
    (20, "feature_cvtermprop_type", "date"), (21, "feature_cvtermprop_type", "canto_session"),
    (22, "feature_cvtermprop_type", "evidence"), (23, "feature_cvtermprop_type", "assigned_by"),
    (24, "feature_cvtermprop_type", "curator_name"), (25, "feature_cvtermprop_type", "community_curated"),
    (26, "feature_cvtermprop_type", "source_file"), (27, "feature_cvtermprop_type", "annotation_throughput_type"),
    (28, "pubprop_type", "canto_curator_role"), (29, "organismprop_type", "taxon_id"),
    (30, "sequence", "ncRNA"),
]


def term_rows(extra=()):
    rows = [(i, cv, None, n, None, False, None) for i, cv, n in TYPE_TERMS]
    return rows + list(extra)


def warehouse(spark, term=(), term_edge=(), feature=(), feature_edge=(), annotation=(), prop=(), pub=()):
    return Warehouse(
        term=table(spark, "term", term_rows(term)),
        term_edge=table(spark, "term_edge", list(term_edge)),
        feature=table(spark, "feature", [f + (False, None) if len(f) == 5 else f for f in feature]),
        feature_edge=table(spark, "feature_edge", list(feature_edge)),
        annotation=table(spark, "annotation", list(annotation)),
        prop=table(spark, "prop", list(prop)),
        pub=table(spark, "pub", list(pub)),
    )


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def col_values(df, col):
    return sorted(r[0] for r in df.select(F.col(col)).collect())
