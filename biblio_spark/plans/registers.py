"""Jobs that build tables across records: merged articles, persons, organisations, identifiers and the classification scheme.

Each reads the dump once. What later steps need of it is stored, and they work on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblio_spark.operators import identifiers as I
from biblio_spark.operators import registers as R
from biblio_spark.operators.clusters import with_clusters
from biblio_spark.operators.organisations import organisation_entries, organisation_register
from biblio_spark.operators.research_output import credited_lines, fractional_output
from biblio_spark.plans import inputs
from biblio_spark.schemas import record_type
from biblio_spark.session import checkpoint_root, work_path
from biblio_spark.sources.articles_store import write_table


def deduplicate_articles(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the lines of each identifier cluster into one article.

    The stored table ``articles`` also holds the contributors and subjects that were counted.
    """
    checkpoint_root(spark)
    lines = inputs.stored(spark, R.mergeable_articles(inputs.records(spark, base_dir)), "article-lines")
    target = f"{output_dir or work_path(spark, 'deduplicated')}/articles"
    write_table(R.merge_articles(with_clusters(lines).drop("link_values")), target)
    return spark.read.parquet(target).drop("contributors", "subjects")


def build_person_register(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Join contributors that share a personal identifier, and write the register of persons."""
    checkpoint_root(spark)
    persons = inputs.stored(spark, R.identified_persons(inputs.records(spark, base_dir, record_type("contribution"))), "identified-persons")
    target = f"{output_dir or work_path(spark, 'persons')}/persons"
    write_table(R.person_register(persons), target)
    return spark.read.parquet(target)


def build_classification_dimension(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the codes in use with their labels (``classification_codes``), and which article lines have them (``article_codes``)."""
    uses = inputs.stored(spark, R.classification_uses(inputs.records(spark, base_dir)), "classification-uses")
    out = output_dir or work_path(spark, "classification")
    write_table(R.classification_links(uses), f"{out}/article_codes")
    write_table(R.classification_dimension(uses), f"{out}/classification_codes")
    return spark.read.parquet(f"{out}/classification_codes")


def build_organisation_register(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the register of organisations: usual names, address and parent, and articles with and without the units below."""
    checkpoint_root(spark)
    entries = inputs.stored(spark, organisation_entries(inputs.records(spark, base_dir)), "organisation-entries")
    target = f"{output_dir or work_path(spark, 'organisations')}/organisations"
    write_table(organisation_register(entries), target)
    return spark.read.parquet(target)


def clean_identifiers(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each identifier with its standard form (``identifiers``), and the lines whose values have none (``unusable_identifiers``)."""
    entries = inputs.stored(spark, I.with_standard_form(I.identifier_entries(inputs.records(spark, base_dir))), "identifier-entries")
    out = output_dir or work_path(spark, "identifiers")
    write_table(I.unusable_identifiers(entries), f"{out}/unusable_identifiers")
    write_table(I.identifier_forms(entries), f"{out}/identifiers")
    return spark.read.parquet(f"{out}/identifiers")


def report_research_output(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write how many merged articles each organisation has a part in per field, and what these parts add up to."""
    checkpoint_root(spark)
    lines = inputs.stored(spark, credited_lines(inputs.records(spark, base_dir)), "credited-lines")
    target = f"{output_dir or work_path(spark, 'research-output')}/research_output"
    write_table(fractional_output(with_clusters(lines)), target)
    return spark.read.parquet(target)
