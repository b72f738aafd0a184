"""The shop's data operators, one module per business area.

Every operator is a plain function from DataFrames to DataFrames; none
collects a table to the driver.
"""
