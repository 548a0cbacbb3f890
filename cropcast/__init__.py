"""cropcast: produce-price and weather analytics on Spark DataFrames.

The library cleans and joins wholesale price, arrival-volume, trade, production
and station-weather tables; rolls daily data up to ten-day periods (dekads);
builds lag and rolling-window features; searches the windows and lags at which
weather and supply track price; profiles supply by season and area; decomposes
seasonal price series; and trains, scores and compares price forecasters.

Every operator is a ``DataFrame -> DataFrame`` function keyed by series
(market, item, grade or station), so one plan serves one commodity or
thousands. Query-level jobs that read whole tables live in
:mod:`cropcast.plans`.
"""

__version__ = "0.1.0"
