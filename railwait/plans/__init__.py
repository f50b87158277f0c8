"""Analytics over the predictions, implemented as DataFrame transformations."""
