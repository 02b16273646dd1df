"""Preparation of text corpora for language-model training: cleaning, de-duplication, mixing,
tokenisation, packing and archiving, each as a Spark job that runs on any number of executors."""
