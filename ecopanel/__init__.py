"""Country-by-year panel analytics on Spark.

The library reads GDP growth, CO2 emissions and commodity trade tables, aligns them into one
country-year panel, and derives from it statistics, forecasts, neural regressors and the
agreement between the two model families.  Every step is a DataFrame job: functions take
DataFrames (or a session and a folder of tables) and return DataFrames.
"""

from ecopanel.functions.names import MEASURES, PANEL_COLUMNS

__all__ = ["MEASURES", "PANEL_COLUMNS"]
