"""Road-demand forecasting on Spark: auditing, cleaning, EDA, feature engineering, training, blending and streaming."""

__version__ = "0.1.0"
