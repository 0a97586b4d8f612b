"""riskframe: credit-default analytics on Spark.

Profiles loan applications, rolls credit-bureau, point-of-sale, card,
earlier-application and payment histories up to one row per applicant,
prunes and encodes the resulting features, trains boosted trees and a
random forest with `pyspark.ml`, measures them by ROC AUC, and writes a
default score for every applicant to be scored.
"""
