"""Pipeline steps that can be run in isolation.

Use these to debug an unexpected metric by inspecting the output of a single step. They call the same
functions as the full jobs and contain no logic of their own.
"""
