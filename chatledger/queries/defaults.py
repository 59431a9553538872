"""Default settings for the built-in queries."""

from datetime import date

from pyspark.sql import SparkSession

from chatledger.plans.roster import Agency
from chatledger.sources.editions import Folders
from chatledger.workspace import create_scratch_dir

# For test runs only: this salt is public, so it provides no privacy. The jobs have no default salt.
TEST_SALT = "test-salt"

# The export date and the last complete month as of that date.
AS_OF = date(2022, 7, 15)
LAST_FULL_MONTH = "2022-06"

# Documents from this ID onward were stored on or after 2022-06-10. Incremental jobs treat them as new.
FIRST_LATE_ID = "62a28980"

# Train/test cutoff: models are trained on earlier events and evaluated on later ones.
HELD_OUT_FROM = "2022-05-01 00:00:00"
# Holdout month whose membership badges are hidden from the imputation model.
HELD_OUT_MONTH = "2021-10"

AGENCY = Agency(
    "Agency", male_group_prefix="Knights", speakers={"English": ("Velmira",)}
)


def create_scratch_dataset(spark: SparkSession) -> Folders:
    """Return empty scratch folders for a single query's tables."""
    return Folders.under(create_scratch_dir(spark, "dataset"))
