-- Subscription rows of the week whose domain is internal.
SELECT metric, labels, ts, value, received FROM samples
WHERE metric = 'subscription_labels'
  AND epoch_us(ts) > {LO_US} AND epoch_us(ts) <= {HI_US}
  AND regexp_full_match(
        coalesce(NULLIF(list_filter(labels, lambda x: x.name = 'email_domain')[1].value, ''), ''),
        '(?s)internal.example|(.*\.|^)corp.example')
