"""Jobs that wire the operators over a folder of input tables, one function per report."""
