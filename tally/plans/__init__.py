"""Reports and analyses: compositions of operators over the tally and feed tables."""
