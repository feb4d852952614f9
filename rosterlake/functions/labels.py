"""Business definitions: job levels, tenure buckets, ratings, funnel stages and termination reasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.columns import Expression, as_column, bucket, map_lookup

# Job levels in each reporting group, ordered from most junior to most senior.
LEVEL_GROUPS = {
    "Junior IC": ("P1", "P2", "P3"),
    "Senior IC": ("P4", "P5", "P6"),
    "Manager": ("M1", "M2"),
    "Director": ("M3", "M4"),
    "Senior Leadership": ("E1", "E2", "E3", "E4", "E5", "E6"),
}
LEVEL_TO_GROUP = {
    level: group for group, levels in LEVEL_GROUPS.items() for level in levels
}

# Tenure buckets, keyed by their inclusive upper bound in months.
TENURE_BUCKETS = {
    12: "0-1 Years",
    24: "1-2 Years",
    36: "2-3 Years",
    48: "3-4 Years",
    60: "4-5 Years",
}
HR_TENURE_BUCKETS = {
    6: "0-6 Months",
    12: "6-12 Months",
    24: "1-2 Years",
    36: "2-3 Years",
    60: "3-5 Years",
}
LONGEST_TENURE_BUCKET = "5+ Years"
NEW_HIRE_MONTHS = 12

# Maps the review tool's rating labels to the warehouse's labels.
RATING_LABELS = {
    "1 - Outstanding": "Significantly Exceeds Expectations",
    "2 - Exceeds Expectations": "Exceeds Expectations",
    "3 - Strong Contributor": "Meets Expectations",
    "4 - Partially Meets Expectations": "Partially Meets Expectations",
    "5 - Does Not Meet Expectations": "Does Not Meet Expectations",
}
HIGH_RATING = 4
MIN_FAVORABLE_SCORE = 4

# Hiring funnel stages, in the order that candidates pass through them.
FUNNEL_STAGES = (
    "Applied",
    "Recruiter Screen",
    "Phone Screen",
    "Technical",
    "Onsite",
    "Offer",
    "Hired",
)
STAGE_RANKS = {stage: rank for rank, stage in enumerate(FUNNEL_STAGES, start=1)}

# Termination reasons that are excluded from attrition because they are structural.
LAYOFF_REASON = "Reduction in Force"
EXCLUDED_REASONS = (
    LAYOFF_REASON,
    "End of Contract",
    "Entity Change",
    "Acquisition/Merger",
    "End of Internship",
    "International Transfer",
    "Relocation",
    "Converting to FT",
)


def level_group(job_level: Expression) -> Column:
    """Return the reporting group of a job level, or null for an unknown level."""
    return map_lookup(job_level, LEVEL_TO_GROUP)


def level_rank(job_level: Expression) -> Column:
    """Return the seniority rank of a job level (1 is the most junior), or null for an unknown level."""
    return map_lookup(
        job_level, {level: rank for rank, level in enumerate(LEVEL_TO_GROUP, start=1)}
    )


def has_manager_level(job_level: Expression) -> Column:
    """Return whether a job level is on the manager or executive track; never null."""
    return F.substring(as_column(job_level), 1, 1).isin("M", "E").eqNullSafe(True)


def rating_label(rating: Expression) -> Column:
    """Return the warehouse label for a rating from 1 to 5, where 5 is best."""
    return F.get(
        F.lit(list(RATING_LABELS.values())), (5 - as_column(rating)).cast("int")
    )


def stage_rank(stage: Expression) -> Column:
    """Return the 1-based position of a stage in the hiring funnel, or null for an unknown stage."""
    return map_lookup(stage, STAGE_RANKS)


def tenure_bucket(months: Expression) -> Column:
    """Return the yearly tenure bucket used by the marts."""
    return bucket(months, TENURE_BUCKETS, LONGEST_TENURE_BUCKET)


def hr_tenure_bucket(months: Expression) -> Column:
    """Return the tenure bucket used by the HR and engagement systems, which split the first year in two."""
    return bucket(months, HR_TENURE_BUCKETS, LONGEST_TENURE_BUCKET)


def top_performer_flag(
    rating: Expression, critical_talent: Expression = "false"
) -> Column:
    """Return 'Y' for a high rating or critical talent, otherwise 'N'; never null."""
    is_top_performer = (as_column(rating) >= HIGH_RATING) | as_column(critical_talent)
    return F.when(is_top_performer, "Y").otherwise("N")


def enps_class(score: Expression) -> Column:
    """Classify an eNPS score from 0 to 10 as Detractor, Passive or Promoter."""
    return bucket(score, {6: "Detractor", 8: "Passive"}, "Promoter")


def pseudonymize_id(employee_id: Expression) -> Column:
    """Hash an ID to a deterministic pseudonym. The hash is unsalted, so anyone who knows the ID can derive it."""
    return F.concat(
        F.lit("USR-"), F.substring(F.sha2(as_column(employee_id), 256), 1, 12)
    )
