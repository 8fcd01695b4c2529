"""Constants of the air-quality domain: the six-level index scale and the pollutant codes."""

from __future__ import annotations

# Lower boundaries (µg/m³) that open index levels 2 to 6, per indicator id.
# SO2 1, NO2 3, O3 6, PM10 21, PM2.5 23.
INDEX_BOUNDARIES: dict[int, tuple[float, ...]] = {
    1: (20.0, 40.0, 125.0, 190.0, 275.0),
    3: (10.0, 25.0, 60.0, 100.0, 150.0),
    6: (60.0, 100.0, 120.0, 160.0, 180.0),
    21: (15.0, 45.0, 120.0, 195.0, 270.0),
    23: (5.0, 15.0, 50.0, 90.0, 140.0),
}

# Forecast feed variable name for each indicator id on the scale.
FORECAST_CODES: dict[int, str] = {
    1: "sulphur_dioxide",
    3: "nitrogen_dioxide",
    6: "ozone",
    21: "pm10",
    23: "pm2_5",
}

# Index levels 1 to 6: display names and colours, in level order.
LEVEL_NAMES: tuple[str, ...] = ("good", "fair", "moderate", "poor", "very poor", "extremely poor")
LEVEL_COLORS: tuple[str, ...] = ("#50f0e6", "#50ccaa", "#f0e641", "#ff5050", "#960032", "#7d2181")

# The monitoring network's local wall clock.
LOCAL_TZ = "Europe/Tallinn"

# Measured values in [NOISE_FLOOR, 0) are sensor noise and are stored as 0.
NOISE_FLOOR = -0.5

# The freshness check fails when the newest measured hour is older than this many hours.
FRESHNESS_HOURS = 6

# Feed names used in the run ledger.
MONITORING = "monitoring"
FORECAST = "forecast"
MEASURED = "measured"
FORECAST_TYPE = "forecast"
OBSERVATION_TYPES = (MEASURED, FORECAST_TYPE)

DEFAULT_INDICATOR_IDS: tuple[int, ...] = tuple(sorted(INDEX_BOUNDARIES))
