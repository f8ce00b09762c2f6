-- Hours, named by their end, in which a cluster of an external customer was seen, and what it ran then.
SELECT c.email_domain, c._id, make_timestamp({T_US} - c.hour * 3600000000) AS seen,
       EXISTS (SELECT 1 FROM m2 p WHERE p.hour = c.hour AND p._id = c._id) AS platform,
       EXISTS (SELECT 1 FROM m4 k WHERE k.hour = c.hour AND k._id = c._id) AS package
FROM m1 c
