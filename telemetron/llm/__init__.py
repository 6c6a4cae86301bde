"""Operations on text and embedding corpora that prepare training data.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies them
to the tables of a data folder.
"""
