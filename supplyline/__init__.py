"""Order-fulfillment, shipment-delay and card-fraud analytics on Spark.

Raw exports are staged into typed models, joined and aggregated into three
marts, checked by declarative quality rules and summarized into dashboard
figures, all as lazy DataFrame functions.
"""

__version__ = "0.1.0"
