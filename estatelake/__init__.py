"""estatelake: a Spark-native bronze/silver/gold pipeline for short-term rental
and property-investment analytics.

Raw rental listings, recorded property sales and a daily weather workbook are
landed (bronze), cleaned and validated (silver), and turned into investment
marts and rankings (gold): borough return on investment, area rental yield,
price-to-rent ratio, occupancy, seasonal trends and top properties and
listings.  Every transformation is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions so Catalyst can push filters into the scans, prune
columns and plan the shuffles.
"""

__version__ = "0.1.0"
