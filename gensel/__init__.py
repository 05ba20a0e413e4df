"""gensel: wrapper feature selection on Spark.

Turns raw roster lines into labelled examples, scores feature subsets by the
hold-out area under the precision-recall curve of a penalised logistic
regression, and searches subsets with a seeded genetic algorithm whose history
is kept as a table.
"""
