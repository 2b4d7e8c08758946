"""Small made-up tables for exact checks.  All rows are invented for the tests."""

import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitstar.sources.schemas import ARRIVALS_SCHEMA, ARRIVAL_NAMES

# Made-up arrival records: repeated ids, an incomplete twin, odd genders, a
# negative age, day 0, and one row that is empty in every column.
ARRIVALS_CSV = """cicid,visatype,i94res,i94port,arrdate,i94mode,i94addr,depdate,i94bir,count,biryear,gender,airline,fltno
1,WT,901,AAA,20545,1,AA,20550,12,1,2004,M,ZZ,10
1,WT,901,AAA,20545,1,AA,20550,12,1,2004,M,ZZ,11
2,WT,902,AAA,20545,1,AA,20551,13,1,2003,F,ZZ,20
3,B2,901,BBB,20574,1,BB,,60,1,1956,F,ZZ,30
3,B2,901,BBB,20574,1,BB,20580,60,1,1956,F,ZZ,30
4,B1,903,QQQ,20454,2,QQ,20460,61,3,1955,M,ZZ,40
5,F1,909,CCC,20513,9,AA,20600,0,1,2016,U,ZZ,50
6,WB,901,AAA,20545,1,BB,20546,-1,1,2017,X,ZZ,60
7,E2,901,BBB,0,1,AA,5,30,1,1930,M,ZZ,70
8,CP,901,AAA,20575,3,AA,20576,40,1,1976,F,,
,,,,,,,,,,,,,
"""

# Made-up temperature readings: a repeated row and missing temperatures.
TEMPERATURES_CSV = """dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude
2000-01-01,10.0,0.1,Alder,Northland,1.00N,1.00E
2000-01-01,10.0,0.1,Alder,Northland,1.00N,1.00E
2000-02-01,20.0,0.1,Alder,Northland,1.00N,1.00E
2000-03-01,,,Alder,Northland,1.00N,1.00E
2000-01-01,5.0,0.1,Birch,Southland,2.00S,2.00E
2000-01-01,,,Cedar,Eastland,3.00N,3.00E
"""

# Made-up country code list with a decorated name.
COUNTRIES_CSV = """code,Name
901,NORTHLAND
902,"SOUTHLAND, REP. OF"
903,EASTLAND
"""

# Made-up demographics: a repeated row, a city with several measures empty
# and a row with every measure empty.
DEMOGRAPHICS_CSV = """city;state;median_age;male_population;female_population;total_population;number_of_veterans;foreign_born;average_household_size;state_code;race;count
Alder;Astate;33.8;40;60;100;5;10;2.60;AA;R1;70
Alder;Astate;33.8;40;60;100;5;10;2.60;AA;R1;70
Alder;Astate;33.8;40;60;100;5;10;2.60;AA;R2;30
Birch;Astate;41.0;;;50;;;;AA;R1;50
Cedar;Bstate;;;;;;;;BB;R1;
"""

# Made-up airfields: two share a code, codes missing, too short or too long.
AIRPORTS_CSV = """ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,iata_code,local_code,coordinates
X1,large_airport,Alder Intl,10,NA,US,US-AA,Alder,X1,AAA,X1,"1.0, 2.0"
X2,small_airport,Alder Strip,12,NA,US,US-AA,Alder,X2,AAA,X2,"1.1, 2.1"
X3,small_airport,Birch Field,,NA,US,US-AA,Birch,X3,BBB,X3,"3.0, 4.0"
X4,closed,Old Cedar,-5,EU,ZZ,ZZ-01,Cedar,X4,CCC,X4,"5.0, 6.0"
X5,heliport,No Code,1,NA,US,US-BB,Cedar,X5,,X5,"7.0, 8.0"
X6,heliport,Short Code,1,NA,US,US-BB,Cedar,X6,0,X6,"7.0, 8.0"
X7,heliport,Long Code,1,NA,US,US-BB,Cedar,X7,DDDD,X7,"7.0, 8.0"
"""


def text_frame(spark: SparkSession, csv_text: str, sep: str = ",") -> DataFrame:
    pdf = pd.read_csv(io.StringIO(csv_text), sep=sep, dtype=str, keep_default_na=False)
    pdf = pdf.replace({"": None})
    schema = T.StructType([T.StructField(c, T.StringType()) for c in pdf.columns])
    return spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None).values.tolist(), schema)


def arrivals_frame(spark: SparkSession, csv_text: str = ARRIVALS_CSV) -> DataFrame:
    text = text_frame(spark, csv_text)
    cols = []
    for field in ARRIVALS_SCHEMA.fields:
        if field.name in text.columns:
            cols.append(text[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*cols).select(*ARRIVAL_NAMES)
