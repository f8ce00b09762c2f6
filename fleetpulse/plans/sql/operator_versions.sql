-- Highest active version per external cluster and package.
SELECT _id, package, version FROM operator_versions
