"""Jobs that perturb party data for differential privacy, and the party CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.operators.noise import gaussian_embedding_noise as add_embedding_noise
from partyframe.operators.noise import randomized_response
from partyframe.plans.lab_jobs import complete_panels, features_array
from partyframe.plans.clients import current_contacts
from partyframe.session import scratch_path
from partyframe.sources.csv_io import export_and_reload
from partyframe.sources.tables import read_table

NOISE_SEED = 20240101


def gaussian_embedding_noise(spark: SparkSession, base_dir: str, seed: int = NOISE_SEED) -> DataFrame:
    """Lab panel vectors clipped to L2 norm 1 with Gaussian noise of multiplier 0.5 added per element."""
    panels = complete_panels(spark, base_dir)
    noisy = add_embedding_noise(features_array(), F.col("sample_id"), clip=1.0, noise_multiplier=0.5, seed=seed)
    return panels.select("sample_id", noisy.alias("noisy"))


def label_randomized_response(spark: SparkSession, base_dir: str, seed: int = NOISE_SEED) -> DataFrame:
    """Current valid subscription labels randomised with eps = 1 over two classes."""
    current = current_contacts(read_table(spark, base_dir, "bank_contacts"))
    return current.select("uid", "y", randomized_response(F.col("y"), F.col("uid"), eps=1.0, classes=2, seed=seed).alias("y_noisy"))


def party_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bank contacts written as bob's headed ';' CSV folder and read back with the declared schema."""
    contacts = read_table(spark, base_dir, "bank_contacts")
    return export_and_reload(spark, contacts, f"{scratch_path(spark, 'party_csv')}/bob")


PARTY_CSV_EXPORT_SQL = "SELECT * FROM bank_contacts"
