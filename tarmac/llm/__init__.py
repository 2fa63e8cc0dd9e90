"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them to the tables of a data folder.
"""
