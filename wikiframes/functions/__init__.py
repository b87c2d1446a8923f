"""Column expressions for text, markup and links. All of them run inside the JVM.

Large expressions take column names instead of Column objects. They reference their input many times, so it
should be an existing column. Using names also lets the expressions be built once and cached.
"""
