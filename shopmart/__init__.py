"""An e-commerce data warehouse on Apache Spark.

Daily CSV extracts of orders, customers, products and payments are loaded into a raw layer,
cleaned into a staging layer and aggregated into marts, which feed checks, reports and analytics.
"""
