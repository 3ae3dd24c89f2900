"""tasador: listing analytics on Spark.

Diagnosis, audited cleaning, market statistics, price models, segmentation,
valuation alerts and exports for property listings, written as DataFrame and
MLlib jobs that scale with the data.
"""
