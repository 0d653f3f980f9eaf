"""Kernel classifiers that train on Spark.

A radial-kernel SVM is approximated by random Fourier features (Rahimi and
Recht, 2007) followed by linear SVMs (``pyspark.ml.classification.LinearSVC``),
one per pair of classes, voting like libsvm's one-versus-one scheme.  Training
is then a distributed gradient aggregate per optimiser step instead of a
kernel matrix on one machine.
"""
