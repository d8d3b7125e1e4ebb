"""Full builds and incremental refreshes of the price, indicator and alert marts."""
