"""aerocast: forecast-versus-measurement analytics for hourly air-quality data on Spark.

Landed JSON responses from a monitoring network and a forecast model are parsed, staged per load
run, merged into an hourly fact table and scored: error metrics, six-level index agreement,
threshold crossings and data-quality checks. Every operator is a DataFrame transformation, so a
single station is only a filter over the same plan that scores the whole network.
"""

__all__ = ["scale", "schemas", "session"]
