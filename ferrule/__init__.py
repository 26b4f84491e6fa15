"""ferrule: predictive-modelling jobs on Spark DataFrames.

Three batch jobs and their streaming scorers, built from composable DataFrame
operators:

* evergreen pages: validate a raw tab-separated page dump, standardize the
  22 page statistics, fit logistic regression / linear SVM by full-batch
  gradient descent, report accuracy and PR / ROC areas, sweep parameters;
* headlines: parse raw headline lines, tokenize, hash into 10,000 buckets,
  weight by IDF, fit multinomial Naive Bayes, sweep smoothing, learn word
  vectors and look up similar words;
* rental demand: validate hourly records, one-hot encode categorical
  columns, fit least squares by gradient descent and regression trees,
  report error metrics, save / reload the model and score raw records.

Every operator takes and returns DataFrames; fitted models are small
DataFrames (or numpy arrays of model size) that can be written as tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "workspace"]
