"""Rating prediction and recommendation on Spark.

Reads star ratings and user, business, check-in, tip and review tables;
builds feature tables; fits boosted regression trees; computes item-to-item
Pearson similarity for collaborative filtering; recommends businesses; and
scores predictions with RMSE and error histograms.  Every step is a
DataFrame, MLlib or Structured Streaming job.
"""
