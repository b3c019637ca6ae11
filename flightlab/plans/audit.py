"""Data quality checks that persist the records that fail them."""

from pyspark.sql import DataFrame, SparkSession

from flightlab.analysis.quality import audit_lines, check_rules
from flightlab.sources.csv_lines import read_lines


def audit_extracts(
    spark: SparkSession, location: str, quarantine_dir: str
) -> DataFrame:
    """Validate every line of each file at ``location`` before loading, and return the counts.

    Lines that are malformed or have a bad date are written to the new ``quarantine_dir`` with their
    file name, line number and rejection reason.
    """
    findings = audit_lines(read_lines(spark, location))
    findings.offenders.write.parquet(quarantine_dir)
    return findings.counts


def audit_flights(flights: DataFrame, violations_dir: str) -> DataFrame:
    """Count violations per rule, writing each with its flight to the new ``violations_dir``."""
    findings = check_rules(flights)
    findings.offenders.write.parquet(violations_dir)
    return findings.counts
