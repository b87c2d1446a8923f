"""Schema definitions for article records."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# A link's anchor text, target, and span in the paragraph (code points, end exclusive).
LINK = StructType(
    [
        StructField("anchor", StringType()),
        StructField("id", StringType()),
        StructField("start", IntegerType()),
        StructField("end", IntegerType()),
    ]
)

# The columns of a converted page, in storage order. links[i] holds the links in paragraphs[i].
ARTICLE = StructType(
    [
        StructField("categories", ArrayType(LINK)),
        StructField("externalLinks", ArrayType(LINK)),
        StructField("highlights", ArrayType(StringType())),
        StructField("integerNamespace", IntegerType()),
        StructField("lang", StringType()),
        StructField("links", ArrayType(ArrayType(LINK))),
        StructField("paragraphs", ArrayType(StringType())),
        StructField("redirect", StringType()),
        StructField("timestamp", StringType()),
        StructField("title", StringType()),
        StructField("wikiTitle", StringType()),
        StructField("type", StringType()),
    ]
)

MAIN_NAMESPACE = 0
TEMPLATE_NAMESPACE = 10
CATEGORY_NAMESPACE = 14
