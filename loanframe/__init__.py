"""loanframe: consumer-loan default-risk analytics on Spark.

The library cleans a raw loan book, derives and encodes model features, makes
repeatable train/test splits, fits and measures logistic default models, keeps a
model store (runs, saved models, dictionaries, registry versions), promotes the
best candidate and scores loans and incoming applications in batch or as a
stream. Every step is a DataFrame or Spark ML transformation, so no table ever
has to fit on one machine.
"""

__version__ = "0.1.0"
