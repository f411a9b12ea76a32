"""shoplens: customer-lifecycle analytics for an online shop, on Spark.

The package turns raw shop data (ERP orders and lines, customers, a product
catalogue, marketing campaigns, actions and spend, and a daily clickstream
export) into a cleaned *silver* layer and a *gold* star schema, and derives
the business measures a marketing and CRM team reads: first-touch
attribution, RFM segments, conversion funnels, marketing payback, CAC, ROAS,
churn, lifetime value and cohort retention.

Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans the whole job; `shoplens.lake.Lake` wires them to a folder of tables.
"""

__version__ = "0.1.0"
