"""martlet: retail sales analytics on Spark.

From raw Parquet tables of transactions, customers and articles, martlet builds a
cleaned star schema (fact_transaction, dim_customer, dim_article) and the analysis
marts a sales dashboard reads: daily and monthly sales, repurchase rates, RFM
customer segments, cohort retention and category sales. On top of the marts it
offers summary checks, growth and audience analyses, a declarative metric layer
for dashboard charts, and streaming jobs that keep the fact and marts current as
transaction files arrive.

Every operator is a plain DataFrame transformation: Spark plans, partitions and
shuffles the work, and nothing whole is brought back to the driver.
"""

__version__ = "0.1.0"
