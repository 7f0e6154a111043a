"""Stock plan publishing and evaluation of historical plans."""
