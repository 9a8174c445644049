"""Column roles, rules and thresholds, as frozen dataclasses with the usual defaults.

Every job takes these as arguments, so a team can change a threshold or a
column name without touching code. Nothing here reads files or the session.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Date columns of a suggestion version, in extract order.
DATE_COLUMNS = (
    "sugg_posted_date",
    "sugg_expiry_date",
    "dismissal_date",
    "response_date",
    "sugg_completion_date",
)

# Raw 0/1 flag columns and the short names their coerced values take.
FLAG_COLUMNS = {
    "adopted_vod__c": "adopted",
    "actioned_vod__c": "actioned",
    "dismissed_vod__c": "dismissed",
    "marked_as_complete_vod__c": "completed",
}

# Columns of the delimited extract, in the usual header order.
EXTRACT_COLUMNS = (
    "guid",
    "suggestion_external_id_vod__c",
    "record_type_name_vod__c",
    "sugg_posted_date",
    "sugg_expiry_date",
    "dismissal_date",
    "response_date",
    "sugg_completion_date",
    "adopted_vod__c",
    "actioned_vod__c",
    "dismissed_vod__c",
    "marked_as_complete_vod__c",
    "metric_group_sk",
    "prod_name",
    "sugg_name",
    "survey_dismissal_answer_1",
    "hcp_id",
    "rep_id",
    "rep_name",
    "salesforce_sk",
)

# The five funnel flags of a clean fact row.
FUNNEL_FLAGS = ("is_accepted", "is_dismissed", "is_adhered", "is_executed", "is_ignored")


@dataclass(frozen=True)
class IngestRules:
    """How raw versions become clean facts."""

    guid: str = "guid"
    strip_columns: tuple[str, ...] = ("record_type_name_vod__c", "suggestion_external_id_vod__c")
    date_columns: tuple[str, ...] = DATE_COLUMNS
    map_left_key: str = "metric_group_sk"
    map_right_key: str = "metric_sk"
    actionable_types: tuple[str, ...] = ("Schedule a Call", "Send a VAE")
    product_column: str = "prod_name"
    reason_column: str = "survey_dismissal_answer_1"


@dataclass(frozen=True)
class ExtractFormat:
    """Layout of delimited extract files."""

    pattern: str = "NBX_SUGGESTION_EXTRACT_*.txt"
    separator: str = "|"
    quote: str = '"'
    encoding: str = "ISO-8859-1"


@dataclass(frozen=True)
class ThresholdRule:
    metric: str
    bound: float
    kind: str  # "min" fires below the bound, "max" above it
    severity: str = "warning"


@dataclass(frozen=True)
class AnomalyRules:
    """The default anomaly rules: z-scores on monthly series, thresholds on cuts."""

    z_warning: float = 1.5
    z_critical: float = 2.0
    min_history: int = 2
    zero_deviation: float = 1e-12
    monthly_metrics: tuple[str, ...] = (
        "adherence_rate",
        "acceptance_rate_total",
        "dismissal_rate_total",
        "no_action_rate",
    )
    market_month_metrics: tuple[str, ...] = ("adherence_rate", "acceptance_rate_total", "no_action_rate")
    market_thresholds: tuple[ThresholdRule, ...] = (
        ThresholdRule("adherence_rate", 0.50, "min"),
        ThresholdRule("no_action_rate", 0.35, "max"),
        ThresholdRule("dismissal_rate_total", 0.40, "max", "critical"),
    )
    medicine_thresholds: tuple[ThresholdRule, ...] = (
        ThresholdRule("adherence_rate", 0.50, "min"),
        ThresholdRule("no_action_rate", 0.35, "max"),
    )


@dataclass(frozen=True)
class UsecaseRules:
    """Flag, strong-performer and call-out tests on use-case KPIs."""

    low_acceptance: float = 0.50
    high_dismissal: float = 0.20
    high_no_action: float = 0.20
    min_volume: int = 50
    strong_acceptance: float = 0.70
    very_good_acceptance: float = 0.80
    strong_max_dismissal: float = 0.20
    strong_max_no_action: float = 0.20
    page_size: int = 8
    callouts_per_page: int = 6
    usecase_family: str = "CEI"


@dataclass(frozen=True)
class BandRules:
    """Inclusive lower bounds of the report's colour bands."""

    heat: tuple[float, ...] = (0.31, 0.51, 0.71)
    acceptance: tuple[float, ...] = (0.40, 0.60, 0.80)
    dismissal: tuple[float, ...] = (0.10, 0.20, 0.35)
    no_action: tuple[float, ...] = (0.30, 0.50)
    zero_below: float = 0.01


@dataclass(frozen=True)
class ReportRules:
    top_reasons: int = 10
    suite_top_reasons: int = 15
    reason_labels: int = 5
    reason_label_width: int = 50
    numbered_reasons: int = 2
    numbered_width: int = 60
    top_anomalies: int = 12
    anomaly_text_width: int = 85
    coverage_rows: int = 10
    heatmap_columns: int = 10
    salesforce_prefix: str = "NBX_CMRCL_"
    customer_suffix: str = "HCO"
    usecases: UsecaseRules = field(default_factory=UsecaseRules)
    bands: BandRules = field(default_factory=BandRules)
