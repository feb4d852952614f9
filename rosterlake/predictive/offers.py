"""Offer acceptance probability model.

Features use only information available when the offer is extended: the candidate's source and the
wait time at each stage of the hiring process.
"""

from pyspark.sql import DataFrame

from rosterlake.predictive import classifier
from rosterlake.sources.store import TableStore

MODEL_NAME = "offer_acceptance_model"

# Maps feature name to (start date column, end date column, bin width in days). Binning captures
# threshold effects of long waits that a linear term would miss.
_WAIT_TIME_FEATURES = {
    "wait_for_first_interview": ("application_date", "stage_1_interview_date", 3),
    "wait_for_second_interview": (
        "stage_1_interview_date",
        "stage_2_interview_date",
        3,
    ),
    "wait_for_offer": ("stage_2_interview_date", "offer_extended_date", 3),
    "time_in_process": ("application_date", "offer_extended_date", 7),
    "requisition_age": ("requisition_fill_start_date", "offer_extended_date", 30),
}
_NUM_BINS = 5

FEATURES = ["origin", "application_channel", *_WAIT_TIME_FEATURES]


def build_offer_features(applications: DataFrame) -> DataFrame:
    """Return deduplicated offers with their date, features and ``accepted`` flag."""
    bin_exprs = [
        f"string(width_bucket(datediff({end}, {start}), 0, {width * _NUM_BINS}, {_NUM_BINS})) AS {name}"
        for name, (start, end, width) in _WAIT_TIME_FEATURES.items()
    ]
    return (
        applications.filter("offer_extended_date IS NOT NULL")
        .selectExpr(
            "candidate_id",
            "offer_extended_date AS offer_date",
            "offer_accept_date IS NOT NULL AS accepted",
            "origin",
            "application_channel",
            *bin_exprs,
        )
        .distinct()
    )


def train(labelled_offers: DataFrame, store: TableStore) -> None:
    """Train the model on offers with a known outcome and save it to the store."""
    classifier.train(
        store,
        MODEL_NAME,
        labelled_offers.withColumnRenamed("accepted", "label"),
        FEATURES,
    )


def score(new_offers: DataFrame, store: TableStore) -> DataFrame:
    """Add each offer's acceptance ``probability`` using the stored model."""
    return classifier.score(store, MODEL_NAME, new_offers, "probability")
