"""Model training: preprocessing, scaling, the four classifier families and hyperparameter tuning.

A trained model is a plain ``pyspark.ml.PipelineModel`` that adds ``score`` and ``prediction`` to a table or a stream.
"""
