"""Format forecasts as text and JSON for downstream consumers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriescast.functions.values import as_column

# Existing consumers parse this exact message and JSON field name, so the "Celcius" misspelling must stay.
FORECAST_MESSAGE_TEMPLATE = "Predicted Temperature is %s Degree Celcius"
RESPONSE_FIELD = "predicted_temperature"


def format_forecast_message(
    predicted: Column | str, template: str = FORECAST_MESSAGE_TEMPLATE
) -> Column:
    """Format the forecast as a message with round-trip precision. Return null if the forecast is null."""
    predicted = as_column(predicted)
    return F.when(
        predicted.isNotNull(), F.format_string(template, predicted.cast("string"))
    )


def format_response_field(predicted: Column | str) -> Column:
    """Cast the forecast to a string and alias it as the response's only field."""
    return as_column(predicted).cast("string").alias(RESPONSE_FIELD)


def format_forecast_response(predicted: Column | str) -> Column:
    """Serialize the forecast as a JSON object. Return null if the forecast is null."""
    return F.when(
        as_column(predicted).isNotNull(),
        F.to_json(F.struct(format_response_field(predicted))),
    )


def escape_tsv_field(text: Column | str) -> Column:
    """Escape backslashes, tabs and line breaks so the text is safe to use as a TSV field."""
    text = as_column(text)
    for char, escaped in (("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r")):
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text
