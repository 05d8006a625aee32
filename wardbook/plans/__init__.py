"""The analyses and jobs of the hospital model, as DataFrame plans.

Each function takes model tables as DataFrames and returns a lazy DataFrame;
nothing runs until the caller acts on the result.
"""
