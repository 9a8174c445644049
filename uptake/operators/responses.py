"""Model responses as data: screening, reason arrays, text cleaning, briefs and payloads.

Responses arrive as a table (``key``, ``text``, ``expected``), or from a function
of the caller that answers batches of briefs. They are checked and joined back to
the report rows they belong to; the briefs and payloads are built here as columns.
Row problems never raise: they become a ``status`` value.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.text import col_, percent_compact, strip_ws

# The warning sign a model gateway puts at the start of an error text.
WARNING_SIGN = "\u26a0"

# One string, number or word of a JSON text.
JSON_SCALAR = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[a-z]+'


def screen_status(text: Column | str) -> Column:
    """``error`` for null text or text starting with the warning sign once stripped; else ``ok``."""
    t = col_(text)
    bad = t.isNull() | strip_ws(t).startswith(WARNING_SIGN)
    return F.when(bad, F.lit("error")).otherwise(F.lit("ok"))


def screen(responses: DataFrame) -> DataFrame:
    """Every response with ``status`` and, when ok, the stripped text as ``clean``."""
    status = screen_status("text")
    return responses.select("key", status.alias("status"), F.when(status == "ok", strip_ws("text")).alias("clean"))


def extract_reasons(responses: DataFrame, prefix: str = "callouts|") -> DataFrame:
    """Reason arrays from call-out responses, with a status for each failure mode.

    The array is the text from the first ``[`` to the last ``]``; items are
    kept as text (numbers and booleans as their JSON text) and stripped.
    Status: ``error`` (screened out), ``no_array``, ``bad_json``,
    ``wrong_length`` or ``ok``; ``reasons`` is set only when ok.
    """
    rows = responses.where(F.col("key").startswith(prefix))
    span = F.regexp_extract(F.col("text"), r"(?s)\[.*\]", 0)
    # Inside an object, text after the array makes the JSON invalid instead of being ignored.
    whole = F.concat(F.lit('{"items":'), span, F.lit("}"))
    parsed = F.from_json(whole, "items array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"})["items"]
    written = F.regexp_extract_all(span, F.lit(JSON_SCALAR), F.lit(0))
    as_text = F.zip_with(parsed, written, lambda item, raw: F.when(raw.rlike("^[-0-9]"), raw).otherwise(item))
    items = F.transform(F.when(F.size(parsed) == F.size(written), as_text).otherwise(parsed), lambda x: strip_ws(x))
    status = (
        F.when(screen_status("text") == "error", F.lit("error"))
        .when(span == "", F.lit("no_array"))
        .when(parsed.isNull(), F.lit("bad_json"))
        .when(F.size(parsed) != F.col("expected"), F.lit("wrong_length"))
        .otherwise(F.lit("ok"))
    )
    return rows.select("key", status.alias("status"), F.when(status == "ok", items).alias("reasons"))


def clean_text(text: Column | str) -> Column:
    """Unwrap ``**bold**`` (shortest match, across lines), drop backslash escapes of ASCII punctuation, strip."""
    t = F.regexp_replace(col_(text), r"(?s)\*\*(.+?)\*\*", "$1")
    t = F.regexp_replace(t, r"\\([!-/:-@\[-`{-~])", "$1")
    return strip_ws(t)


def summaries(responses: DataFrame, prefix: str = "summary|") -> DataFrame:
    """Cleaned summary responses per market (``market`` = text after the bar); null stays null."""
    rows = responses.where(F.col("key").startswith(prefix))
    return rows.select(F.substring(F.col("key"), len(prefix) + 1, 1 << 30).alias("market"), clean_text("text").alias("text"))


def briefs(context: DataFrame, period: Column | None = None, low_volume: int = 50) -> DataFrame:
    """One plain-text brief per market from its context row: the input to a summary model.

    It opens with the task, then gives the adoption figures in one sentence, what
    works (by tier), and what to look into, each with its evidence. Use cases
    under ``low_volume`` suggestions are named as thin evidence.
    """
    percent = lambda rate: F.concat(percent_compact(rate), F.lit("%"))

    def evidence(uc: Column) -> Column:
        thin = F.when(uc["suggestions"] < low_volume, F.lit(", thin evidence")).otherwise(F.lit(""))
        return F.concat(F.lit(" ["), uc["suggestions"].cast("string"), F.lit(" shown"), thin, F.lit("]"))

    def working(uc: Column) -> Column:
        return F.concat(uc["usecase"], F.lit(" for "), uc["brand"], F.lit(" is "), uc["tier"], F.lit(": "),
                        percent(uc["acceptance"]), F.lit(" accepted"), evidence(uc))

    def doubtful(uc: Column) -> Column:
        value = F.when(uc["value"].between(0, 1), percent(uc["value"])).otherwise(uc["value"].cast("string"))
        return F.concat(uc["usecase"], F.lit(" for "), uc["brand"], F.lit(" stands out by "), uc["metric"], F.lit(" = "), value, evidence(uc))

    def section(title: str, items: Column, line, empty: str) -> Column:
        numbered = F.transform(items, lambda uc, i: F.concat((i + 1).cast("string"), F.lit(". "), line(uc)))
        body = F.when(F.size(items) > 0, F.array_join(numbered, "\n")).otherwise(F.lit(empty))
        return F.concat(F.lit(f"## {title}\n"), body)

    when = F.lit("") if period is None else F.coalesce(F.concat(F.lit(" in "), period), F.lit(""))
    task = F.concat(F.lit("Write three sentences for the team in "), F.col("country"),
                    F.lit(" on how reps used their suggestions"), when, F.lit(". Use only the facts below."))
    figures = F.concat(
        F.lit("Of "), F.col("total_suggestions").cast("string"), F.lit(" suggestions across "), F.col("total_ucs").cast("string"),
        F.lit(" use cases, "), percent("acceptance_rate"), F.lit(" were accepted, "), percent("dismissal_rate"),
        F.lit(" dismissed and "), percent("no_action_rate"), F.lit(" left alone."),
    )
    brief = F.concat_ws(
        "\n\n", task, figures,
        section("Working", F.col("strong"), working, "Nothing stands out yet."),
        section("To look into", F.col("flagged"), doubtful, "Nothing is flagged."),
    )
    return context.select("country", brief.alias("brief"))


def generate(briefs: DataFrame, model: Callable[[pd.Series], pd.Series], prefix: str = "summary|") -> DataFrame:
    """One response (``key``, ``text``) per market from ``model``, which answers a batch of briefs in order."""

    @F.pandas_udf("string")
    def answer(batch: pd.Series) -> pd.Series:
        return model(batch)

    return briefs.select(F.concat(F.lit(prefix), F.col("country")).alias("key"), answer("brief").alias("text"))


def callout_payloads(callouts: DataFrame) -> DataFrame:
    """One JSON array per (medicine, page) of its call-outs in ``seq`` order, with ``n_items``."""
    items = F.array_sort(
        F.collect_list(
            F.struct(
                "seq", "use_case", "metric", "acceptance_rate", "dismissal_rate", "no_action_rate", "total_suggestions"
            )
        )
    )
    grouped = callouts.groupBy("medicine", "page").agg(items.alias("_items"))
    payload = F.transform(
        F.col("_items"),
        lambda x: F.struct(
            x["use_case"].alias("use_case"), x["metric"].alias("metric"), x["acceptance_rate"].alias("acceptance_rate"),
            x["dismissal_rate"].alias("dismissal_rate"), x["no_action_rate"].alias("no_action_rate"),
            x["total_suggestions"].alias("total_suggestions"),
        ),
    )
    return grouped.select("medicine", "page", F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"), F.size("_items").cast("int").alias("n_items"))


def attach_reasons(callouts: DataFrame, extracted: DataFrame, prefix: str = "callouts|", fail_on_error: bool = False) -> DataFrame:
    """Each call-out with the reason at its position in its page's response.

    Without one the reason is empty or, with ``fail_on_error``, the job fails and names the page.
    """
    keyed = callouts.withColumn("_key", F.concat(F.lit(prefix), F.col("medicine"), F.lit("|"), F.col("page").cast("string")))
    joined = keyed.join(extracted.withColumnRenamed("key", "_key"), "_key", "left")
    given = F.when(F.col("status") == "ok", F.get(F.col("reasons"), F.col("seq") - 1))
    missing = F.raise_error(F.concat(F.lit("no reason for a call-out of "), F.col("_key"))) if fail_on_error else F.lit("")
    reason = F.when(given.isNotNull(), given).otherwise(missing)
    return joined.select("medicine", "page", "seq", "use_case", "metric", reason.alias("reason"))


def report_pages(
    pages: DataFrame, callouts: DataFrame, extracted: DataFrame, prefix: str = "callouts|", fail_on_error: bool = False
) -> DataFrame:
    """One record per (medicine, page): its use cases with rates, its call-outs with reasons, and how the reasons fared.

    ``reason_status`` is ``not_needed`` without call-outs, ``no_response`` if the
    model gave none, else the response's own status. With ``fail_on_error`` the job
    fails, naming the page, where reasons are missing or don't match the call-outs.
    """
    page = ["medicine", "page"]
    rates = ["acceptance_rate_total", "dismissal_rate_total", "no_action_rate", "total_suggestions"]
    without_rank = lambda uc: F.struct(*[uc[c].alias(c) for c in ("sugg_name", *rates)])
    records = pages.groupBy(*page).agg(
        F.min("brand_rank").alias("brand_rank"),
        F.transform(F.array_sort(F.collect_list(F.struct("uc_rank", "sugg_name", *rates))), without_rank).alias("use_cases"),
    )
    items = F.array_sort(F.collect_list(F.struct("seq", "use_case", "metric", "reason")))
    listed = attach_reasons(callouts, extracted, prefix).groupBy(*page).agg(items.alias("callouts"))
    key = F.concat(F.lit(prefix), F.col("medicine"), F.lit("|"), F.col("page").cast("string"))
    joined = records.join(listed, page, "left").withColumn("key", key).join(extracted, "key", "left")
    status = F.when(F.col("callouts").isNull(), "not_needed").otherwise(F.coalesce("status", F.lit("no_response")))
    if fail_on_error:
        complete = (status == "not_needed") | ((status == "ok") & (F.size("reasons") == F.size("callouts")))
        failure = F.raise_error(F.concat(F.lit("reasons are missing or don't match: "), F.col("key"))).cast("string")
        status = F.when(complete, status).otherwise(failure)
    none = F.array().cast("array<struct<seq:int,use_case:string,metric:string,reason:string>>")
    return joined.select(*page, "brand_rank", "use_cases", F.coalesce("callouts", none).alias("callouts"), status.alias("reason_status"))


def market_payloads(context: DataFrame) -> DataFrame:
    """One JSON document per market with its headline KPIs and use-case lists, as sent to a model."""
    body = F.struct(
        "total_suggestions", "acceptance_rate", "dismissal_rate", "no_action_rate", "total_ucs", "flagged", "strong"
    )
    return context.select("country", F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))
