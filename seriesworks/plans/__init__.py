"""Reports, exports and the load pipeline composed from the operators."""
