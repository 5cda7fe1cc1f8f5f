import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators import forecast
from orderlens.plans import analysis_jobs as aj

FORECASTS = [
    ("forecast_regression", aj.forecast_regression),
    ("forecast_regression_by_product_line", aj.forecast_regression_by_product_line),
    ("forecast_scaling", aj.forecast_scaling),
    ("forecast_scaling_by_territory", aj.forecast_scaling_by_territory),
]


@pytest.fixture
def trend_series(spark):
    # 28 invented months from a January: sales 100 + 10 t, plus 500 every November.
    rows = []
    for t in range(28):
        y, m = 2021 + t // 12, t % 12 + 1
        rows.append((dt.datetime(y, m, 15), Decimal(100 + 10 * t + (500 if m == 11 else 0))))
    return spark.createDataFrame(rows, "order_date timestamp_ntz, sales decimal(18,2)")


def test_regression_recovers_trend_and_seasonality(trend_series):
    row = forecast.forecast_regression(trend_series, dt.date(2023, 4, 30)).first()
    assert row.actual_ytd == pytest.approx(1420)
    assert row.slope == pytest.approx(10)
    assert row.full_year_forecast == pytest.approx(5240)


def test_scaling_uses_earlier_years_ratio(trend_series):
    row = forecast.forecast_scaling(trend_series, dt.date(2023, 4, 30)).first()
    assert row.ytd_sales == pytest.approx(1420)
    assert row.full_year_forecast == pytest.approx(6248)


def test_regression_needs_thirteen_months(trend_series):
    short = trend_series.where("order_date < timestamp_ntz'2022-01-01'")
    row = forecast.forecast_regression(short, dt.date(2021, 12, 31)).first()
    assert row.slope is None and row.full_year_forecast is None
