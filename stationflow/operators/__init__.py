"""DataFrame-to-DataFrame transforms.

``normalize`` turns raw payloads into flat readings, ``quality`` applies the
verification rule, ``audit`` builds the data-quality reports, and ``rows``
selects rows after an expensive expression without repeating it. Every function
works the same on a batch and on a streaming DataFrame unless it says otherwise
(the grouped reports need an output mode that suits aggregation on a stream).
"""
